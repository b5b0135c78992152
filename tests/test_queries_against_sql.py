"""Compare each SQL-expressible query with its reference SQL on typical, edge-case and empty tables."""

import pytest

from corpusfreq.plans import (
    frequencies,
    generation,
    keywords,
    models,
    phrases,
    profiles,
    saved_counts,
    tokens,
    upkeep,
    vocabulary,
)
from tests.helpers import get_executed_plan
from tests.sql_check import assert_matches_sql

SQL_BY_QUERY = {
    tokens.tokenize_whitespace: tokens.WHITESPACE_TOKENS_SQL,
    tokens.tokenize_space: tokens.SPACE_TOKENS_SQL,
    tokens.strip_non_alnum: tokens.STRIPPED_TOKENS_SQL,
    tokens.normalize_tokens: tokens.NORMALIZED_TOKENS_SQL,
    frequencies.count_words: frequencies.RAW_COUNTS_SQL,
    frequencies.rank_counts: frequencies.RANKED_RAW_COUNTS_SQL,
    frequencies.write_counts: frequencies.RANKED_RAW_COUNTS_SQL,
    frequencies.word_count_by_language: frequencies.LANGUAGE_COUNTS_SQL,
    frequencies.file_word_counts: frequencies.FILE_COUNTS_SQL,
    frequencies.secondary_sort: frequencies.POSITION_WITHIN_COUNT_SQL,
    frequencies.frequency_buckets: frequencies.FREQUENCY_BUCKETS_SQL,
    frequencies.frequency_spectrum: frequencies.FREQUENCY_SPECTRUM_SQL,
    frequencies.rank_coverage: frequencies.RANK_COVERAGE_SQL,
    saved_counts.read_counts: saved_counts.COUNT_PAIRS_SQL,
    saved_counts.sort_count_files: saved_counts.SORTED_COUNT_FILES_SQL,
    saved_counts.verify_count_files: saved_counts.COUNT_DIFFERENCES_SQL,
    saved_counts.audit_count_files: saved_counts.COUNT_FILE_AUDIT_SQL,
    saved_counts.merge_counts: saved_counts.MERGED_SHARDS_SQL,
    saved_counts.normalize_saved_counts: saved_counts.NORMALIZED_SHARDS_SQL,
    saved_counts.flatten_buckets: saved_counts.FLATTENED_BUCKETS_SQL,
    generation.gen_vocabulary: generation.RECIPE_WORDS_SQL,
    generation.scale_to_total: generation.SCALED_SHARDS_SQL,
    generation.corpus_totals: generation.PLAN_TOTALS_SQL,
    generation.expected_answer: generation.PLAN_ANSWERS_SQL,
    generation.expand_counts: generation.PLANNED_OCCURRENCES_SQL,
    generation.pack_lines: generation.PACKED_LINES_SQL,
    generation.corpus_round_trip: generation.PLAN_AGAINST_COUNTS_SQL,
    upkeep.write_corpus: upkeep.EXPORTED_LINES_SQL,
    upkeep.inverted_index: upkeep.POSTINGS_SQL,
    upkeep.recount_revised_files: upkeep.COUNTS_BEFORE_AND_AFTER_SQL,
    upkeep.daily_counts_backfill: upkeep.DAILY_COUNTS_SQL,
    profiles.audit_corpus_lines: profiles.LINE_AUDIT_SQL,
    profiles.tokenizer_comparison: profiles.TOKENIZER_DIFFERENCES_SQL,
    profiles.character_counts: profiles.CHARACTER_COUNTS_SQL,
    profiles.file_statistics: profiles.FILE_STATISTICS_SQL,
    profiles.folder_rollup: profiles.FOLDER_ROLLUP_SQL,
    vocabulary.top_words: vocabulary.TOP_WORDS_SQL,
    vocabulary.vocabulary_counts: vocabulary.DICTIONARY_USAGE_SQL,
    vocabulary.unknown_words: vocabulary.UNKNOWN_WORDS_SQL,
    vocabulary.vocabulary_growth: vocabulary.VOCABULARY_GROWTH_SQL,
    vocabulary.trending_words: vocabulary.TRENDING_WORDS_SQL,
    vocabulary.spelling_variants: vocabulary.SPELLING_VARIANTS_SQL,
    keywords.top_words_per_folder: keywords.FOLDER_TOP_WORDS_SQL,
    keywords.file_keywords: keywords.FILE_KEYWORDS_SQL,
    keywords.folder_keywords: keywords.FOLDER_KEYWORDS_SQL,
    keywords.folder_similarity: keywords.FOLDER_SIMILARITY_SQL,
    keywords.word_dispersion: keywords.WORD_DISPERSION_SQL,
    phrases.ngram_counts: phrases.PHRASE_COUNTS_SQL,
    phrases.concordance: phrases.CONCORDANCE_SQL,
    phrases.word_cooccurrence: phrases.COOCCURRENCE_SQL,
    phrases.word_graph_rank: phrases.WORD_CENTRALITY_SQL,
    models.zipf_fit: models.ZIPF_FIT_SQL,
    models.heaps_fit: models.HEAPS_FIT_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query, data_dir):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, data_dir, SQL_BY_QUERY[query])
    for forbidden_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert forbidden_operator not in get_executed_plan(result_df)
