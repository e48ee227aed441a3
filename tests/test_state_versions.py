"""State versions are the same after a stop and resume, and states that were never replaced are not stored."""

from compare import assert_same

from tidewatch.plans import reference_sql
from tidewatch.sources import tables as tb
from tidewatch.sources.topics import folder_stream
from tidewatch.streaming.runner import run_to_end
from tidewatch.streaming.state_versions import read_state_versions, start_state_versions


def test_resumes_with_the_same_versions(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    messages, params = tb.read_table(spark, folder, "messages"), tb.run_params(spark, folder)
    for part in ("seq < 1000", "seq between 1000 and 1001", "seq > 1001"):
        messages.where(part).coalesce(2).write.mode("append").parquet(f"{tmp_path}/inbox")
        run_to_end(start_state_versions(folder_stream(spark, f"{tmp_path}/inbox", messages.schema), params, str(tmp_path)))
    found = read_state_versions(spark, str(tmp_path))
    assert_same(found, folder, reference_sql("stage_state_versions"))
    stored = spark.read.format("statestore").option("stateVarName", "replaced").load(f"{tmp_path}/checkpoints/versions").count()
    assert stored == found.where("state_version > 1").select("run_id", "stage", "stage_key").distinct().count()
