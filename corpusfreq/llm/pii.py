"""PII detection and redaction with a semi-Markov conditional random field (CRF).

The tagger scores whole candidate segments by their shape, check digits and context, and jointly
predicts the boundaries and types of all entities in a window. Matches of the four base patterns are
always reported. The tagger adds entities that regexes cannot distinguish from non-PII text: names,
street addresses, dates of birth, national phone and ID numbers, bank accounts and obfuscated email
addresses.

Common words are computed over all texts; the weights are fitted on a bounded sample. The common
word vocabulary grows with the corpus, so it stays in a DataFrame. Windows whose tags may depend on
it are deferred and resolved with a join. Tagging with a supplied tagger is a shuffle-free projection.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    length,
    pmod,
    sha2,
    size,
    struct,
    unhex,
)

from corpusfreq.functions.numbers import seeded_hash
from corpusfreq.llm.arrays import offsets_to_row_indices, find_run_offsets
from corpusfreq.llm.characters import (
    ALNUM,
    CAPITAL,
    DECIMAL,
    LOWER,
    SPACE,
    STOP,
    Characters,
)
from corpusfreq.llm.frames import map_chunks, materialize_and_release, sanitize_text
from corpusfreq.llm.pii_examples import generate_synthetic_examples
from corpusfreq.llm.pii_features import (
    CONTEXT_CHARS,
    KINDS,
    Excerpt,
    TokenForm,
    Tokens,
    find_base_spans,
    form_of,
)
from corpusfreq.llm.semi_crf import Segment, SemiCrf
from corpusfreq.llm.spans import (
    SPANS_TYPE,
    Span,
    sort_spans,
    with_precomputed_spans_masked,
    with_spans,
    with_spans_masked,
)
from corpusfreq.operators.joins import join_lookup
from corpusfreq.session import shuffle_partitions

SAMPLE_DOCUMENTS = 20_000
SAMPLE_ROWS = 200
SAMPLE_CHARS = 2_000
SYNTHETIC_ROWS = 1_400

_LABELS = (None, *KINDS)
_MAX_CACHE_ENTRIES = 100_000
_EXCERPTS_TYPE = (
    "array<struct<text: string, offset: bigint, start: bigint, end: bigint>>"
)
# Match the "at" or "dot" in an obfuscated email address, and a capitalized word mid-sentence.
_EMAIL_CONTINUATION = re.compile(r" \W?(?:at|dot)\b")
_MID_SENTENCE_CAPITALIZED_WORD = re.compile(r" (?<=[\w,] )([^\W\d_a-z][^\W\d_]+)")


class PartialTagResult(NamedTuple):
    """A text's resolved ``spans``, and ``excerpts`` pending a common-word lookup of ``words``."""

    spans: list[Span]
    excerpts: list[Excerpt]
    words: list[str]


class _TokenFormCache(dict):
    """Cache of token forms, computed on first access."""

    def __init__(self, ordinary: Iterable[str]) -> None:
        self._ordinary = frozenset(ordinary)

    def __missing__(self, piece: str) -> TokenForm:
        return _cache_put(self, piece, form_of(piece, self._ordinary))


class PiiTagger:
    """A PII tagger fitted on ``(text, spans)`` examples. Call it with a text to get its spans.

    ``ordinary`` holds common words (see :func:`collect_common_words`), which are unlikely names.
    """

    def __init__(
        self,
        examples: Iterable[tuple[str, list[Span]]],
        seed: int = 0,
        ordinary: Iterable[str] = (),
    ) -> None:
        self._forms = _TokenFormCache(ordinary)
        self._decoded: dict[tuple[TokenForm, ...], list[Segment]] = {}
        self._certain: dict[tuple[TokenForm, ...], list[Segment] | None] = {}
        lattices = (
            _build_training_lattices(self._tokens(text), spans)
            for text, spans in examples
        )
        self._field = SemiCrf(len(_LABELS)).fit(chain.from_iterable(lattices), seed)

    def __call__(self, text: str) -> list[Span]:
        return _merge_spans(chain(find_base_spans(text), self.tag(text)))

    def tag(self, text: str) -> Iterator[Span]:
        """Yield the spans predicted by the CRF, including any that a base pattern also matches."""
        tokens = self._tokens(text)
        for start, end in tokens.windows():
            yield from _segments_to_spans(
                tokens, start, self._decode(tokens, start, end)
            )

    def drafts(self, texts: list[str]) -> Iterator[PartialTagResult]:
        """Partially tag each text, deferring windows that additional common words could affect."""
        for text, tokens in zip(texts, Tokens.of_all(texts, self._forms.__getitem__)):
            spans = list(find_base_spans(text))
            excerpts = []
            words = set()
            for start, end in tokens.windows():
                segments = self._decode_if_certain(tokens, start, end)
                if segments is None:
                    excerpts.append(tokens.excerpt(start, end))
                    words.update(tokens.proper_words(start, end))
                elif segments:
                    spans += _segments_to_spans(tokens, start, segments)
            yield PartialTagResult(spans, excerpts, sorted(words))

    def settle(self, partial: PartialTagResult) -> list[Span]:
        """Return all spans for a partial result whose ``words`` are filtered to common words."""
        spans = list(partial.spans)
        common_words = set(partial.words)
        for text, offset, start, end in partial.excerpts:
            tokens = self._tokens_knowing(text, common_words)
            spans += _segments_to_spans(
                tokens, start, self._decode(tokens, start, end), offset
            )
        return _merge_spans(spans)

    def _decode(self, tokens: Tokens, start: int, end: int) -> list[Segment]:
        # Cache by signature: most windows are a sentence's first word in one of a few contexts.
        signature = tokens.signature(start, end)
        segments = self._decoded.get(signature)
        if segments is None:
            segments = self._field.decode(tokens.candidates(start, end))
            if signature:
                _cache_put(self._decoded, signature, segments)
        return segments

    def _decode_if_certain(
        self, tokens: Tokens, start: int, end: int
    ) -> list[Segment] | None:
        """Decode a window, or return None if the result may depend on a common-word lookup."""
        signature = tokens.signature(start, end)
        segments = self._certain.get(signature, False)
        if segments is not False:
            return segments
        words = tokens.proper_words(start, end)
        if words and not signature or len(words) > 1:
            return None
        segments = self._decode(tokens, start, end)
        if words:
            text, _, first, stop = tokens.excerpt(start, end)
            if segments != self._decode(
                self._tokens_knowing(text, set(words)), first, stop
            ):
                segments = None
        return _cache_put(self._certain, signature, segments) if signature else segments

    def _tokens_knowing(self, text: str, ordinary: set[str]) -> Tokens:
        def get_form(piece: str) -> TokenForm:
            is_common = piece.lstrip().lower() in ordinary
            return form_of(piece, ordinary) if is_common else self._forms[piece]

        return Tokens(text, get_form)

    def _tokens(self, text: str) -> Tokens:
        return Tokens(text, self._forms.__getitem__)


def find_pii(docs: DataFrame, tagger: PiiTagger | None = None) -> DataFrame:
    """Add or replace ``spans`` with the PII found in ``text``, sorted by start and then kind.

    Null or empty text has no spans. Rows are tagged independently; other columns pass through.
    Without a ``tagger``, the result matches one fitted on :func:`build_weakly_labeled_examples`
    and :func:`collect_common_words` of ``docs``. In that case ``docs`` is scanned several times.
    """
    return (
        with_spans(docs, tagger) if tagger else _with_self_trained_spans(docs, "spans")
    )


def redact_pii(docs: DataFrame, tagger: PiiTagger | None = None) -> DataFrame:
    """Mask :func:`find_pii` spans with placeholders like ``<EMAIL>``. Other text is unchanged."""
    if tagger:
        return with_spans_masked(docs, tagger)
    spans_col = f"spans_{uuid.uuid4().hex}"
    return with_precomputed_spans_masked(
        _with_self_trained_spans(docs, spans_col), spans_col
    ).drop(spans_col)


def fit_tagger(
    labeled_df: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_chars: int = SAMPLE_CHARS,
    synthetic_rows: int = SYNTHETIC_ROWS,
    seed: int = 0,
    ordinary: Iterable[str] = (),
) -> PiiTagger:
    """Fit on ``synthetic_rows`` generated sentences and a deterministic sample of ``labeled_df``.

    ``labeled_df`` needs ``text`` and ``spans`` columns. The sample has at most ``sample_rows``
    distinct rows, drawn from those with at most ``sample_chars`` characters of text.
    """
    examples = _build_training_examples(
        labeled_df, sample_rows, sample_chars, synthetic_rows, seed
    )
    return PiiTagger(examples, seed, ordinary)


def build_weakly_labeled_examples(
    docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, seed: int = 0
) -> DataFrame:
    """Build training examples from snippets around base spans, labeled by the base patterns.

    Texts are sampled deterministically, with an expected count of at most ``sample_documents``, to
    avoid another pass of the whole corpus through Python. Snippets that may contain a name are
    excluded, since the patterns would label it as non-PII.
    """

    def label_snippets(batch: pa.RecordBatch) -> dict:
        snippets = [
            text[
                max(span.start - CONTEXT_CHARS // 2, 0) : span.end + CONTEXT_CHARS // 2
            ]
            for text in batch["text"].to_pylist()
            for span in find_base_spans(text)
        ]
        snippets = [
            snippet
            for snippet in snippets
            if not Tokens(snippet).has_capitalized_phrase()
        ]
        return {
            "text": snippets,
            "spans": [list(find_base_spans(snippet)) for snippet in snippets],
        }

    return map_chunks(
        _sample_texts(docs, sample_documents, seed),
        label_snippets,
        f"text string, spans {SPANS_TYPE}",
    )


def collect_common_words(docs: DataFrame) -> list[str]:
    """Collect all of :func:`build_common_word_table`, most frequent first, for :func:`fit_tagger`."""
    ranked_df = build_common_word_table(docs).orderBy(desc("n_lower"), "word")
    return ranked_df.select("word").toArrow()["word"].to_pylist()


def build_common_word_table(docs: DataFrame) -> DataFrame:
    """Return each ``word`` that is lowercase in at least as many texts as capitalize it mid-sentence.

    ``n_lower`` is the document frequency of the lowercase form. All texts are counted.
    """
    schema = "word string, n_lower bigint, n_capital bigint"
    counts_df = map_chunks(
        docs.select(sanitize_text().alias("text")), _count_cases, schema
    )
    totals_df = counts_df.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("n_lower", "n_capital"))
    )
    return totals_df.filter("n_lower >= n_capital").select("word", "n_lower")


def _count_cases(batch: pa.RecordBatch) -> dict:
    """Count each word's lowercase and capitalized document frequencies, in separate rows."""
    texts = batch["text"].to_pylist()
    capitalized_counts = Counter()
    for text in texts:
        capitalized_counts.update(
            {
                word.lower()
                for word in _MID_SENTENCE_CAPITALIZED_WORD.findall(text)
                if word.istitle()
            }
        )
    lowercase_words, n_lower = _count_standalone_words(Characters(texts))
    return {
        "word": pa.concat_arrays(
            [lowercase_words, pa.array(list(capitalized_counts), pa.string())]
        ),
        "n_lower": np.pad(n_lower, (0, len(capitalized_counts))),
        "n_capital": np.pad(
            np.fromiter(capitalized_counts.values(), np.int64),
            (len(lowercase_words), 0),
        ),
    }


def _count_standalone_words(chars: Characters) -> tuple[pa.Array, np.ndarray]:
    """Return standalone lowercase words outside email addresses, and their document frequencies."""
    starts = chars.starts
    ends = chars.ends
    kinds = chars.kinds
    is_standalone = chars.holds & (ALNUM | DECIMAL | CAPITAL | LOWER) == ALNUM | LOWER
    is_standalone &= (
        kinds[starts - 1] & kinds[ends + (kinds[ends] & STOP > 0)] & SPACE > 0
    )
    is_standalone &= ~np.isin(
        ends, [match.start() for match in _EMAIL_CONTINUATION.finditer(chars.joined)]
    )
    words = chars.strings(
        starts[is_standalone], ends[is_standalone]
    ).dictionary_encode()
    text_indices = offsets_to_row_indices(
        np.searchsorted(starts[is_standalone], chars.offsets)
    )
    pairs = np.sort(words.indices.to_numpy().astype(np.int64) << 32 | text_indices)
    return words.dictionary, np.bincount(pairs[find_run_offsets(pairs)[:-1]] >> 32)


def _with_self_trained_spans(docs: DataFrame, column: str) -> DataFrame:
    common_words_df = materialize_and_release(
        build_common_word_table(docs).select("word")
    )
    spans_df = _tag_distinct_texts(
        docs, _fit_corpus_tagger(docs, common_words_df), common_words_df
    )
    joined_df = join_lookup(
        docs.select(_text_key(), struct("*").alias("row")), spans_df, ["key"], "left"
    )
    spans = coalesce("spans", array().cast(SPANS_TYPE))
    return joined_df.select(col("row").withField(column, spans).alias("row")).select(
        "row.*"
    )


def _fit_corpus_tagger(docs: DataFrame, ordinary: DataFrame) -> PiiTagger:
    """Fit a tagger, collecting only the common words in ``ordinary`` that affect its weights."""
    examples = _build_training_examples(
        build_weakly_labeled_examples(docs),
        SAMPLE_ROWS,
        SAMPLE_CHARS,
        SYNTHETIC_ROWS,
        seed=0,
    )
    tokenized = (Tokens(text) for text, _ in examples)
    words = {
        word for tokens in tokenized for word in tokens.proper_words(0, len(tokens))
    }
    training_words_df = docs.sparkSession.createDataFrame(
        pa.table({"word": sorted(words)})
    )
    matched_df = ordinary.join(broadcast(training_words_df), "word", "semi")
    return PiiTagger(examples, ordinary=[row.word for row in matched_df.collect()])


def _tag_distinct_texts(
    docs: DataFrame, tagger: PiiTagger, ordinary: DataFrame
) -> DataFrame:
    """Return ``key`` and ``spans`` per distinct text with PII, using the full common-word table."""

    def pretag_batch(batch: pa.RecordBatch) -> dict:
        partial_results = tagger.drafts(batch["text"].to_pylist())
        return {
            "key": batch["key"],
            **dict(zip(PartialTagResult._fields, zip(*partial_results))),
        }

    def resolve_batch(batch: pa.RecordBatch) -> dict:
        partial_results = (
            PartialTagResult(
                [Span(**s) for s in spans],
                [Excerpt(**e) for e in excerpts],
                words or [],
            )
            for spans, excerpts, words in zip(
                *(batch[name].to_pylist() for name in PartialTagResult._fields)
            )
        )
        return {"key": batch["key"], "spans": list(map(tagger.settle, partial_results))}

    schema = f"key binary, spans {SPANS_TYPE}"
    texts_df = docs.select(_text_key(), sanitize_text().alias("text"))
    partial_df = map_chunks(
        texts_df,
        pretag_batch,
        f"{schema}, excerpts {_EXCERPTS_TYPE}, words array<string>",
    )
    partial_df = partial_df.filter(size("spans") + size("excerpts") > 0).dropDuplicates(
        ["key"]
    )
    partial_df = materialize_and_release(partial_df)
    candidate_words_df = partial_df.select("key", explode("words").alias("word"))
    matched_df = join_lookup(candidate_words_df, ordinary, ["word"], "semi")
    words_by_key_df = (
        matched_df.groupBy("key").agg(collect_list("word").alias("words")).hint("merge")
    )
    # Excerpts are small but CPU-intensive, so their partitions must not be sized by bytes.
    pending_df = partial_df.drop("words").repartition(
        shuffle_partitions(docs.sparkSession), "key"
    )
    resolved_df = map_chunks(
        pending_df.join(words_by_key_df, "key", "left"), resolve_batch, schema, "key"
    )
    return materialize_and_release(resolved_df.filter(size("spans") > 0))


def _text_key() -> Column:
    return unhex(sha2("text", 256)).alias("key")


def _build_training_examples(
    labeled_df: DataFrame,
    sample_rows: int,
    sample_chars: int,
    synthetic_rows: int,
    seed: int,
) -> list[tuple[str, list[Span]]]:
    eligible_df = (
        labeled_df.select("text", "spans")
        .dropna()
        .filter(length("text") <= sample_chars)
    )
    sample_df = (
        eligible_df.distinct()
        .orderBy(seeded_hash(seed, "text", "spans"))
        .limit(sample_rows)
    )
    return [*sample_df.collect(), *generate_synthetic_examples(synthetic_rows, seed)]


def _sample_texts(docs: DataFrame, sample_documents: int, seed: int) -> DataFrame:
    n_buckets = docs.count() // sample_documents + 1
    sample_df = docs.filter(pmod(seeded_hash(seed, "text"), n_buckets) == 0)
    return sample_df.select(sanitize_text().alias("text"))


def _segments_to_spans(
    tokens: Tokens, start: int, segments: list[Segment], offset: int = 0
) -> Iterator[Span]:
    for first, stop, label in segments:
        char_start, char_end = tokens.bounds(start + first, start + stop)
        yield Span(_LABELS[label], offset + char_start, offset + char_end, False)


def _merge_spans(candidates: Iterable[Span]) -> list[Span]:
    """Return all base spans and the CRF spans not contained in another span, sorted."""
    spans, max_end = [], 0
    for span in sorted(
        candidates, key=lambda span: (span.start, -span.end, not span.is_base)
    ):
        if span.is_base or span.end > max_end:
            spans.append(span)
            max_end = max(max_end, span.end)
    return sort_spans(spans, KINDS)


def _cache_put(cache: dict, key: object, value: object) -> object:
    if len(cache) >= _MAX_CACHE_ENTRIES:
        cache.clear()
    cache[key] = value
    return value


def _build_training_lattices(tokens: Tokens, spans: list[Span]) -> Iterator[tuple]:
    """Yield candidates and gold segments per window, skipping those where a span splits a token."""
    for start, end in tokens.windows():
        bounds = [tokens.bounds(index, index + 1) for index in range(start, end)]
        start_indices = {first: index for index, (first, _) in enumerate(bounds)}
        end_indices = {stop: index for index, (_, stop) in enumerate(bounds, 1)}
        overlapping = [
            s for s in spans if s.start < bounds[-1][1] and s.end > bounds[0][0]
        ]
        if all(
            span.start in start_indices and span.end in end_indices
            for span in overlapping
        ):
            gold_segments = [
                (start_indices[s.start], end_indices[s.end], _LABELS.index(s.kind))
                for s in overlapping
            ]
            yield tokens.candidates(start, end), gold_segments
