"""Word frequency analysis for large text corpora with PySpark."""

from corpusfreq.functions.text import Tokenizer, lowercase, normalize, strip_non_alnum
from corpusfreq.jobs.generation import generate_corpus
from corpusfreq.jobs.word_count import count_files
from corpusfreq.operators.buckets import flatten_buckets, frequency_buckets
from corpusfreq.operators.counting import (
    corpus_totals,
    count_text,
    count_words,
    merge_counts,
    word_count,
    word_count_normalized,
    word_count_space,
)
from corpusfreq.operators.ordering import rank_counts, ranking, secondary_sort
from corpusfreq.operators.tokens import (
    normalize_tokens,
    tokenize_space,
    tokenize_whitespace,
)
from corpusfreq.session import get_session
from corpusfreq.sources.count_files import read_counts, read_ranking, write_counts
from corpusfreq.sources.text_files import read_lines, read_text_lines, write_corpus

__all__ = [
    "Tokenizer",
    "corpus_totals",
    "count_files",
    "count_text",
    "count_words",
    "flatten_buckets",
    "frequency_buckets",
    "generate_corpus",
    "get_session",
    "lowercase",
    "merge_counts",
    "normalize",
    "normalize_tokens",
    "rank_counts",
    "ranking",
    "read_counts",
    "read_lines",
    "read_ranking",
    "read_text_lines",
    "secondary_sort",
    "strip_non_alnum",
    "tokenize_space",
    "tokenize_whitespace",
    "word_count",
    "word_count_normalized",
    "word_count_space",
    "write_corpus",
    "write_counts",
]
