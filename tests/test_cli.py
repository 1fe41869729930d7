"""The command line from files to table; all postings are made up."""

import gzip
import os

import pandas as pd

from feedloom import cli
from feedloom.sources import feed
from tests.helpers import NINE
from tests.test_streaming import FILE_A, FILE_B


def test_load_profile_and_stream(spark, scratch, monkeypatch):
    columns = ["column_name", "position", "raw_type", "rule", "rule_arg", "target_type", "max_length", "nullable"]
    specs = [(s.name, s.position, s.raw_type, s.rule, s.rule_arg, s.target_type, s.max_length, s.nullable) for s in NINE.columns]
    pd.DataFrame(specs, columns=columns).astype({"rule_arg": "Int32", "max_length": "Int32"}).to_parquet(f"{scratch}/contract.parquet")
    for name, lines in (("feed/2023-01/a", FILE_A), ("drop/b", FILE_B)):
        os.makedirs(os.path.dirname(f"{scratch}/{name}"))
        with gzip.open(f"{scratch}/{name}.jsonl.gz", "wt") as f:
            f.write("\n".join(lines) + "\n")
    common = ["--contract", f"{scratch}/contract.parquet"]
    table = ["--warehouse", f"{scratch}/table"]
    files = ["--feed-root", f"{scratch}/feed"]
    monkeypatch.setattr(feed, "TASK_BYTES", 50)
    loaded = cli.main(["load", *common, *table, *files, "--as-of", "2023-02-15"], spark)
    assert (loaded["feed"], loaded["corrupt"], loaded["loaded"]) == (4, 1, 2)
    profile = cli.main(["profile", *common, *files], spark)
    assert list(profile.values()) == sorted(profile.values(), reverse=True)
    assert profile["region"] == 100.0
    cli.main(["stream", *common, *table, "--drop", f"{scratch}/drop", "--state", f"{scratch}/state"], spark)
    assert sorted(r.posting_id for r in spark.read.parquet(f"{scratch}/table").collect()) == ["k1", "k2", "k4"]


def test_large_gzip_files_are_parsed_by_several_tasks(spark, scratch, monkeypatch):
    path = f"{scratch}/big.jsonl.gz"
    with gzip.open(path, "wt") as f:
        f.write("\n".join(f'{{"posting_id":"k{i}"}}' for i in range(2_000)))
    selected = spark.createDataFrame([(path, os.path.getsize(path))], "path string, length long")
    assert feed.read_listed_files(spark, selected, NINE.raw_schema()).rdd.getNumPartitions() == 1
    monkeypatch.setattr(feed, "TASK_BYTES", os.path.getsize(path) // 4)
    spread = feed.read_listed_files(spark, selected, NINE.raw_schema())
    assert spread.count() == 2_000 and "RoundRobinPartitioning(" in spread._jdf.queryExecution().executedPlan().toString()
