"""Worked cases of the content audit, the latency files and the in-graph job; all rows are made up for the tests."""
from tidewatch.sources.results import read_latency_summaries
from tidewatch.sources.topics import folder_stream
from tidewatch.streaming.graph_job import read_graph_job, start_graph_job
from tidewatch.streaming.runner import run_to_end


def test_latency_files_skip_everything_but_data_lines(spark, tmp_path):
    lines = {"7": ["TIME\tLATENCY_MEAN\tLATENCY_MEDIAN\tLATENCY_P99", "Curling: http://jobs", "100\t5\t4\tnull", "100\t5\t4\tnull", "x\t1\t2\t3", "1\t2\t3", ""],
             "run_id=8": ["200\t-5\t4.5\t9", "Curling: \t1\t2\t3"]}
    for folder, text in lines.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "latency.txt").write_text("\n".join(text))
    found = sorted(tuple(r) for r in read_latency_summaries(spark, str(tmp_path)).collect())
    assert found == [(7, 100, 5, 4, None), (7, 100, 5, 4, None), (8, 200, -5, None, 9)]


def test_graph_job_resumes_with_the_same_counts(spark, tmp_path):
    trials = spark.createDataFrame([(1, 2, 10, True), (2, 3, 4, False), (3, 0, 4, False), (4, 1, 0, True)],
                                   "trial_id long, parallelism int, keys_per_partition int, shuffle boolean")
    log = spark.createDataFrame([(t, k % 3, k, k, k % 7) for t in (1, 2, 9) for k in range(40)] + [(1, 0, 3, 3, 3)],
                                "trial_id long, lane int, input_ts long, data long, key long")
    for part in ("data < 11", "data between 11 and 30 or data = 5", "data > 30"):
        log.where(part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        run_to_end(start_graph_job(folder_stream(spark, f"{tmp_path}/log", log.schema), trials, str(tmp_path)))
    found = {r.trial_id: (r.records, r.states, r.state_bytes) for r in read_graph_job(spark, trials, str(tmp_path)).collect()}
    assert found == {1: (40, 7, 700_000), 2: (40, 12, 3_000_000), 3: (0, 0, 0), 4: (0, 0, None)}
