"""The jobs over the small odd tables: NULLs, repeated rows and repeated keys, compared with DuckDB."""

import pytest

from tessera.plans import corpus, graph, matrix, text
from tests.oracle import assert_same_rows

CASES = [
    (text.word_count_job, text.WORD_COUNT_SQL), (text.word_count_stages_job, text.WORD_COUNT_SQL),
    (text.first_lines, text.FIRST_LINES_SQL), (text.word_count_per_file, text.WORD_COUNT_PER_FILE_SQL),
    (text.word_count_per_collection, text.WORD_COUNT_PER_COLLECTION_SQL), (text.top_words, text.TOP_WORDS_SQL),
    (text.top_words_per_language, text.TOP_WORDS_PER_LANGUAGE_SQL),
    (text.word_length_histogram, text.WORD_LENGTH_HISTOGRAM_SQL), (text.bigram_count, text.BIGRAM_COUNT_SQL),
    (text.document_frequency, text.DOCUMENT_FREQUENCY_SQL), (text.tf_idf, text.TF_IDF_SQL),
    (text.term_document_matrix, text.TERM_DOCUMENT_MATRIX_SQL),
    (text.corpus_file_stats, text.CORPUS_FILE_STATS_SQL), (text.file_similarity, text.FILE_SIMILARITY_SQL),
    (text.word_count_per_day, text.WORD_COUNT_PER_DAY_SQL), (text.topic_keywords, text.TOPIC_KEYWORDS_SQL),
    (corpus.corpus_version_diff, corpus.CORPUS_VERSION_DIFF_SQL),
    (graph.edge_list_dedup_job, graph.EDGE_LIST_DEDUP_SQL), (graph.triangle_count, graph.TRIANGLE_COUNT_SQL),
    (matrix.matvec_transpose_job, matrix.MATVEC_TRANSPOSE_SQL),
    (corpus.corpus_latest_versions, corpus.CORPUS_LATEST_VERSIONS_SQL),
    (corpus.corpus_line_validation, corpus.CORPUS_LINE_VALIDATION_SQL),
    (graph.edge_list_parse, graph.EDGE_LIST_PARSE_SQL), (graph.adjacency_lists, graph.ADJACENCY_LISTS_SQL),
    (graph.out_degree, graph.OUT_DEGREE_SQL), (graph.in_degree, graph.IN_DEGREE_SQL),
    (graph.count_sources, graph.COUNT_SOURCES_SQL), (graph.dead_end_nodes, graph.DEAD_END_NODES_SQL),
    (graph.repeated_edges, graph.REPEATED_EDGES_SQL), (graph.host_link_graph, graph.HOST_LINK_GRAPH_SQL),
    (graph.node_index, graph.NODE_INDEX_SQL), (graph.link_matrix, graph.LINK_MATRIX_SQL),
    (graph.pagerank_job, graph.PAGERANK_SQL), (graph.rank_votes_step, graph.RANK_VOTES_STEP_SQL),
    (graph.edge_line_validation, graph.EDGE_LINE_VALIDATION_SQL),
    (graph.late_edge_files, graph.LATE_EDGE_FILES_SQL),
    (graph.reachable_within_hops, graph.REACHABLE_WITHIN_HOPS_SQL),
    (matrix.matrix_cells_latest, matrix.MATRIX_CELLS_LATEST_SQL),
    (matrix.matrix_cells_validation, matrix.MATRIX_CELLS_VALIDATION_SQL),
    (matrix.column_cells, matrix.COLUMN_CELLS_SQL), (matrix.matrix_transpose, matrix.MATRIX_TRANSPOSE_SQL),
    (matrix.matrix_row_sums, matrix.MATRIX_ROW_SUMS_SQL),
    (matrix.matrix_column_sums, matrix.MATRIX_COLUMN_SUMS_SQL),
    (matrix.matrix_sparsity_profile, matrix.MATRIX_SPARSITY_PROFILE_SQL),
    (matrix.matrix_frobenius_norm, matrix.MATRIX_FROBENIUS_NORM_SQL),
    (matrix.matvec_big_vector_job, matrix.MATVEC_BIG_VECTOR_SQL),
    (matrix.matvec_cells_job, matrix.MATVEC_CELLS_SQL), (matrix.matmul_two_pass_job, matrix.MATMUL_SQL),
    (matrix.matmul_pass_sizes, matrix.MATMUL_PASS_SIZES_SQL), (matrix.matmul_chain, matrix.MATMUL_CHAIN_SQL),
    (matrix.gram_matrix, matrix.GRAM_MATRIX_SQL), (matrix.dense_to_cells, matrix.DENSE_TO_CELLS_SQL),
    (matrix.matvec_small_vector_job, matrix.MATVEC_SMALL_VECTOR_SQL),
    (matrix.compare_products_job, matrix.COMPARE_PRODUCTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
