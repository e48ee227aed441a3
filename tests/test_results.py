"""Result folders in the harness layout: plain files per run, debug lines mixed in."""

import os
import tempfile

from tidewatch.sources.results import CONFIGURATION_HEADER, read_results


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def test_harness_layout(spark):
    # made up for the test: one run folder as the benchmark harness saves it
    root = tempfile.mkdtemp(prefix="tw-results-")
    run = os.path.join(root, "42")
    conf = "5000 1000000 2 3 3 0 1000 100 0.001 map true event 0 200 2 single_kill 2 causal true false 1000 5 100".split()
    _write(f"{run}/configuration", ["\t".join(CONFIGURATION_HEADER), "\t".join(conf)])
    _write(f"{run}/throughput", ["TIME\tTHROUGHPUT\tPART-0\tPART-1", "1000\t150\t100\t50",
                                 "Subscribed to partitions [0, 1]", "1500\t0\t0\t0"])
    _write(f"{run}/killtime", ["tm-16 2 0 1772610275053"])
    _write(f"{run}/network/network-2-0", ["TIME\tRX\tTX", "1000\t10\t20", "1500\t\t25"])
    res = read_results(spark, root)
    kinds = {r.kind: r.n for r in res.groupBy("kind").count().withColumnRenamed("count", "n").collect()}
    assert kinds == {"configuration": 23, "throughput": 8, "killtime": 4, "network": 6}
    assert {r.run_id for r in res.collect()} == {42}
    tput = {(r.row_key, r.column): r.number for r in res.where("kind = 'throughput'").collect()}
    assert tput[("1000", "PART-1")] == 50.0 and tput[("1500", "THROUGHPUT")] == 0.0
    net = {(r.row_key, r.column): r.number for r in res.where("kind = 'network'").collect()}
    assert net[("1500", "RX")] is None and net[("1500", "TX")] == 25.0
    kill = {r.column: r.value for r in res.where("kind = 'killtime'").collect()}
    assert kill == {"host": "tm-16", "depth": "2", "subtask": "0", "kill_ts": "1772610275053"}
    series = {r.series for r in res.where("kind = 'network'").collect()}
    assert series == {"network-2-0"}
