"""Synthetic web pages with known article text, in descriptive, obfuscated or unlabeled markup."""

from __future__ import annotations

import random

from tests.llm.made_up import generate_sentence, sample_words

STYLES = ("semantic", "named", "obscure", "bare")

_SEMANTIC_TAGS = {
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "story": "article",
    "content": "main",
}


def generate_page(rng: random.Random, style: str) -> tuple[str, str]:
    """Return the HTML of a random page and the text of its article."""
    obfuscated_classes: dict[str, str] = {}

    def make_container(role: str, *children: str) -> str:
        class_name = obfuscated_classes.setdefault(role, f"c{rng.randrange(10**6)}")
        attribute = {"obscure": f" class={class_name}", "bare": ""}.get(
            style, f" class={role}"
        )
        tag = _SEMANTIC_TAGS.get(role, "div") if style == "semantic" else "div"
        return f"<{tag}{attribute * (tag == 'div')}>{''.join(children)}</{tag}>"

    def maybe_include(markup: str) -> str:
        return markup * (rng.random() < 0.6)

    def make_label(n_words: int) -> str:
        return " ".join(sample_words(rng, n_words))

    def make_links(n_words: int) -> str:
        items = (
            f"<li><a href=/>{make_label(n_words)}</a></li>"
            for _ in range(rng.randint(3, 8))
        )
        return f"<ul>{''.join(items)}</ul>"

    def make_paragraph(min_words: int, max_words: int) -> str:
        return f"<p>{generate_sentence(rng, rng.randint(min_words, max_words))}</p>"

    blocks = [("p", generate_sentence(rng, rng.randint(30, 80)))]
    for tag in rng.choices(
        ["p", "p", "p", "p", "h2", "blockquote"], k=rng.choice([0, 1, 4, 12])
    ):
        blocks.append(
            (
                tag,
                (
                    make_label(4)
                    if tag == "h2"
                    else generate_sentence(rng, rng.randint(2, 80))
                ),
            )
        )
    body = [f"<{tag}>{text}</{tag}>" for tag, text in blocks]
    body.insert(
        1,
        maybe_include(
            make_container("ad", f"<a href=/>{make_label(8)}</a> {make_label(1)}")
        ),
    )
    title = make_label(6)
    title_tag = rng.choice(["h1", "h1", "h2"])
    body_html = rng.choice(["".join(body), make_container("text", *body)])

    byline = rng.choice(["<b>{}</b>", "<a href=/u>{}</a> 3 May", "<div>{} says:</div>"])
    comments = [
        make_container("comment", byline.format(make_label(2)), make_paragraph(5, 70))
        for _ in range(rng.randint(2, 9))
    ]
    content = make_container(
        "content",
        make_container("story", f"<{title_tag}>{title}</{title_tag}>", body_html),
        maybe_include(
            make_container("comments", f"<h3>{make_label(2)}</h3>", *comments)
        ),
    )
    page = [
        maybe_include(
            make_container("notice", make_paragraph(15, 30), "<a href=/>OK</a>")
        ),
        make_container(
            "header",
            f"<a href=/>{make_label(2)}</a>",
            make_container("menu", make_links(1)),
        ),
        content,
        maybe_include(
            make_container(
                "sidebar",
                f"<h3>{make_label(2)}</h3>",
                maybe_include(make_paragraph(10, 25)),
                make_links(5),
            )
        ),
        make_container("footer", make_links(1), make_paragraph(5, 20)),
    ]
    return "".join(page), " ".join([title, *(text for _, text in blocks)])
