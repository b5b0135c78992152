"""Edge-case test tables. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from corpusfreq.sources.tables import SCHEMAS
from tests.helpers import BOM, arrow_table, at

INT64_MAX = 2**63 - 1

TOKENS = [
    *"the the the the The THE cat cat, Cat dog e-mail email".split(),
    *"3.14 314 --- null NULL 10 9 Z a é".split(),
    *'Don\'t a_b x² Straße ΟΔΟΣ Σ ΑΣ1Α Α1Σ İ 你好,世界 ٣ "hi" back\\slash 😀 𝒜𝒜 ～ é%20+'.split(),
    *"house mouse mouse mouse houses hous hoose".split(),
    "e\N{COMBINING ACUTE ACCENT}",
    "x\vy",
    "x\N{NO-BREAK SPACE}y",
    "x\N{LINE SEPARATOR}y",
    "nul\0byte",
    f"{BOM}marked",
]
SEPARATORS = [" "] * 12 + ["  ", "\t", "\f", "\r", "\n", "\r\n", " \t "]

COUNT_TEXTS = [
    "a\t3 b 2",
    "a +3 a -3 a 007",
    " c\f0\r",
    "",
    " \t",
    None,
    f"big {INT64_MAX} big -{INT64_MAX}",
    f"low {-INT64_MAX - 1} low {INT64_MAX}",
    "5 5",
    f"{BOM}x 000000000000000000000009",
]
MALFORMED_TEXTS = [
    "a 3 b",
    "word\tcount",
    "a 1.5",
    "a 1e3",
    "a ٣",
    "a +",
    "a 3\v",
    "a 3\N{LINE SEPARATOR}",
    "a 1_000",
    f"a {INT64_MAX + 1}",
]

RAW_FILES = [
    ("mixed.txt", b"\xef\xbb\xbfa\rb\r\nc\n\nd"),
    ("two marks.txt", b"\xef\xbb\xbf\xef\xbb\xbfa\n\xef\xbb\xbfb\n"),
    ("only mark", b"\xef\xbb\xbf"),
    ("empty", b""),
    ("blank", b"\n\r\r\n"),
    (
        "100% [é+]*.txt",
        b"cut \xe2\x82\nhalf \xed\xa0\x80 \xf0\x9f\x98 \xc0\xaf \xff\xfe end\xc3",
    ),
    ("copy=1", b"a b\ta\r"),
    ("copy=2", b"a b\ta\r"),
    ("_hidden", b"never"),
    ("_hidden=too", b"never"),
    (".hidden", b"never"),
]


def write_tables(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_text(rng: random.Random, max_tokens: int = 9) -> str:
    tokens = rng.choices(TOKENS, k=rng.choice([0, 1, 1, 2, max_tokens]))
    return "".join(token + rng.choice(SEPARATORS) for token in tokens)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    words = [*TOKENS, None, "", "a\tb", "two words", "line\nbreak"]
    languages = ["en", "EN", "", None, "a/b", "07"]
    shard_cnts = [None, -3, 0, 1, 1, 7]
    plan_cnts = [None, -1, 0, 2, 5]
    return {
        "corpus_lines": _generate_corpus_lines(rng),
        "corpus_files": [
            (1, "depot", "a.txt", "news"),
            (2, "Depot", "a.txt", None),
            (3, None, "b.txt", "news"),
            (4, "depot", "c.txt", "legal"),
            (5, "", "d.txt", ""),
            (6, "depot", "e.txt", "news"),
            (7, "wire=2", "apart.txt", "legal"),
            (8, "007", "wordless.txt", "news"),
            (99, "unused", "no lines.txt", "fiction"),
        ],
        "file_revisions": [
            (1, 2, at(days=30), False, "first try"),
            (3, 2, at(days=31), False, "wins the\ttie"),
            (3, 2, at(days=31), False, "wins the\ttie"),
            (2, 2, at(days=31), True, None),
            (4, 3, at(days=30), True, "deleted anyway"),
            (5, 4, at(days=30), False, None),
            (7, 7, at(days=30), True, None),
            (6, 7, at(days=32), False, "back again"),
            (8, 500, at(days=30), False, "a new file"),
        ],
        "raw_files": RAW_FILES,
        "documents": [
            (
                n,
                rng.choice([None, generate_edge_case_text(rng, 30)]),
                rng.choice(languages),
            )
            for n in range(80)
        ],
        "count_lines": _generate_count_lines(rng),
        "shard_counts": [
            *(
                (
                    rng.randint(1, 6),
                    rng.choice(words),
                    rng.choice(shard_cnts),
                    at(hours=n),
                )
                for n in range(300)
            ),
            (7, "stuck", 4, at()),
            (8, "huge", 2**40, at()),
            (8, "huge", 2**40, at()),
            (9, "slow", 5, at()),
            (10, "exact", 6_000_000, at()),
        ],
        "count_buckets": [
            (
                rng.randint(1, 3),
                rng.choice([None, -1, 0, 1, 2]),
                rng.choice([None, [], sample, sample]),
            )
            for sample in (rng.choices(words, k=12) for _ in range(40))
        ],
        "vocabulary": [
            ("the", True),
            ("a", True),
            ("cat", False),
            ("dog", None),
            ("mouse", False),
            ("Cat", True),
            ("e-mail", False),
            ("οδος", False),
            ("unseen", None),
        ],
        "recipes": [
            (1, ["a", "b"], 500, 7),
            (2, ["a", "aa", "a", None, "", "x y", "t\t"], 0, 2),
            (3, [], 10, 5),
            (4, ["solo"], 100, 1),
            (-5, [BOM, "É"], 300, 3),
        ],
        "plan_counts": [
            *(
                (rng.randint(1, 3), rng.choice(words), rng.choice(plan_cnts))
                for _ in range(200)
            ),
            (1, "many", 10_000),
            (4, "unused", 0),
            (5, None, 3),
        ],
        "token_sequences": [
            (sequence, pos, rng.choice(words))
            for sequence in (1, 2)
            for pos in (
                -1,
                0,
                1,
                2,
                99_999,
                100_000,
                100_001,
                500_000,
                INT64_MAX - 1,
                INT64_MAX,
            )
        ],
    }


def _generate_corpus_lines(rng: random.Random) -> list[tuple]:
    line_keys = [(1, n) for n in range(1, 200) if n % 17]
    for file_id in (2, 3, 4, 5):
        line_keys += [(file_id, n) for n in rng.sample(range(1, 70), file_id * 6)]
    line_keys += [
        (6, n) for n in (-1001, -1, 0, 2, 63, 64, 127, 129, 999, 1000, 2**40, INT64_MAX)
    ]
    line_keys += [(-INT64_MAX, 1), (INT64_MAX, 1), (INT64_MAX, 2)]
    lines = []
    for file_id, line_no in line_keys:
        day = rng.choice([0, 1, 2, 7, 8, 9, 20])
        minute = rng.choice([0, 359, 360, 1439])
        written_at = at(days=day, minutes=minute)
        received_at = written_at + timedelta(
            seconds=rng.choice([-5, 1, 3600, 3601, 200_000])
        )
        text = None if rng.random() < 0.05 else generate_edge_case_text(rng)
        nullable_written_at = None if rng.random() < 0.1 else written_at
        lines.append((file_id, line_no, text, nullable_written_at, received_at))
    lines += [(7, 1, "shares nothing", at(days=-30_000, hours=1), at())]
    lines += [(8, 5, "--- ...", at(), at())]
    lines += [(9, 1, None, None, at())]
    lines += (
        rng.sample(lines, 20) + [(1, 17, "one line, many copies", at(), at())] * 150
    )
    rng.shuffle(lines)
    return lines


def _generate_count_lines(rng: random.Random) -> list[tuple]:
    files = {
        (1, "baseline"): ["b\t9", "a\t2", "c\t2"],
        (1, "candidate"): ["c 2 a 2", "b 9"],
        (2, "baseline"): COUNT_TEXTS,
        (2, "candidate"): ["a 3", *MALFORMED_TEXTS, "z 1"],
        (3, "candidate"): [
            f"{rng.choice(TOKENS)}\t{rng.randint(0, 3)}" for _ in range(120)
        ],
        (4, "Baseline"): ["a 1", "a 1"],
        (5, "baseline"): [None],
    }
    return [
        (*file_key, 2 * index + 1, text)
        for file_key, lines in files.items()
        for index, text in enumerate(lines)
    ]
