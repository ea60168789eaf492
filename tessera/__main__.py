"""Command-line jobs: ``spark-submit -m tessera <job> ...`` or ``python -m tessera <job> ...``.

    wordcount INPUT OUTPUT                 word counts as ('word', n) lines
    wordcount-stages INPUT OUTPUT          also OUTPUT_flatMap, _filter, _map, _reduceByKey
    wordcount-partitions INPUT OUTPUT [N]  repartition the lines over N (4) partitions first
    pagerank INPUT OUTPUT [STEPS]          undamped PageRank of edge-list files (11 steps)
    matvec-random N OUTPUT                 seeded random N x N matrix times vector
    matvec-small TABLES OUTPUT QUARANTINE  dense d times small vector w
    matvec-big TABLES OUTPUT               sparse a times long vector x
    matvec-transpose TABLES OUTPUT         a transposed times long vector u
    matvec-cells TABLES OUTPUT             sparse b times vector y in one pass
    edge-table TABLES OUTPUT QUARANTINE    edges of all edge lines, each line once
    matmul TABLES OUTPUT                   a times b, as cells and as dense rows

INPUT is a folder, file or glob of text files, or a Parquet table with a
``line`` column.  Outputs must not exist yet.
"""

from __future__ import annotations

import sys

from tessera.plans import jobs
from tessera.session import build_session


def main(argv: list[str]) -> int:
    if not argv or argv[0] in ("-h", "--help"):
        print(__doc__)
        return 0 if argv else 2
    cmd, args = argv[0], argv[1:]
    spark = build_session(app_name=f"tessera-{cmd}")
    try:
        if cmd == "wordcount":
            jobs.run_word_count(spark, args[0], args[1])
        elif cmd == "wordcount-stages":
            jobs.run_word_count_stages(spark, args[0], args[1])
        elif cmd == "wordcount-partitions":
            jobs.run_word_count(spark, args[0], args[1], int(args[2]) if len(args) > 2 else 4)
        elif cmd == "pagerank":
            jobs.run_pagerank(spark, args[0], args[1], int(args[2]) if len(args) > 2 else 11)
        elif cmd == "matvec-random":
            jobs.run_matvec_random(spark, int(args[0]), args[1])
        elif cmd == "matvec-small":
            jobs.run_matvec_small_vector(spark, args[0], args[1], args[2])
        elif cmd == "matvec-big":
            jobs.run_matrix_job(spark, "matvec_big_vector_job", args[0], args[1])
        elif cmd == "matvec-transpose":
            jobs.run_matrix_job(spark, "matvec_transpose_job", args[0], args[1])
        elif cmd == "matvec-cells":
            jobs.run_matrix_job(spark, "matvec_cells_job", args[0], args[1])
        elif cmd == "edge-table":
            jobs.run_edge_list_dedup(spark, args[0], args[1], args[2])
        elif cmd == "matmul":
            jobs.run_matmul_two_pass(spark, args[0], args[1])
        else:
            print(f"unknown job {cmd!r}\n{__doc__}", file=sys.stderr)
            return 2
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
