"""File selection and reading gzipped JSON lines from a folder tree."""

import gzip
import os


from feedloom.sources import listing
from feedloom.sources.feed import read_feed_files, read_jsonl, read_listed_files
from tests.helpers import NINE

MONTHS = [f"2023-{m:02d}" for m in range(1, 9)]


def make_tree(root):
    for month in MONTHS:
        folder = os.path.join(root, month)
        os.makedirs(folder)
        for part in range(3):
            with gzip.open(os.path.join(folder, f"part-{part}.jsonl.gz"), "wt") as f:
                f.write(f'{{"posting_id":"{month}-{part}","sequence_number":{part},"date":"{month}-02"}}\n')
                if month == "2023-08" and part == 0:
                    f.write('{"posting_id":"broken",\n')
                    f.write('{"posting_id":"shape","region":"not an object"}\n')
        with open(os.path.join(folder, "notes.txt"), "w") as f:
            f.write("decoy\n")


def test_selection_over_listing(spark, scratch):
    make_tree(scratch)
    objects = listing.list_objects(spark, scratch)
    assert objects.count() == 32
    selected = listing.select_feed_files(objects, 6, 2)
    names = sorted(p.split("/")[-2] + "/" + p.split("/")[-1] for p in [r.path for r in selected.collect()])
    assert names == sorted(f"{m}/part-{i}.jsonl.gz" for m in MONTHS[2:] for i in (0, 1))
    assert listing.select_feed_files(objects, 6, None).count() == 18
    one = listing.select_feed_files(objects, 1, 1).collect()
    assert [r.path.split("/")[-2:] for r in one] == [["2023-08", "part-0.jsonl.gz"]]
    ledger = selected.orderBy("path").limit(5).select("path")
    assert listing.unseen_files(selected, ledger.unionByName(ledger)).count() == 7


def test_read_gz_with_contract_schema(spark, scratch):
    make_tree(scratch)
    selected = listing.select_feed_files(listing.list_objects(spark, scratch), 1, 1)
    rows = read_listed_files(spark, selected, NINE.raw_schema()).collect()
    good = [r for r in rows if r._corrupt_record is None]
    bad = [r for r in rows if r._corrupt_record is not None]
    assert [r.posting_id for r in good] == ["2023-08-0"]
    assert good[0].source_path.endswith("2023-08/part-0.jsonl.gz")
    assert len(bad) == 2
    assert all(r.region is None for r in rows)


def test_missing_column_reads_as_null(spark, scratch):
    make_tree(scratch)
    df = read_feed_files(spark, [os.path.join(scratch, "2023-01", "part-0.jsonl.gz")], NINE.raw_schema())
    row = df.first()
    assert row.it_skills is None and row.region is None


def test_inferred_read_merges_schemas(spark, scratch):
    make_tree(scratch)
    df = read_jsonl(spark, [os.path.join(scratch, m) for m in MONTHS[-2:]])
    assert {"posting_id", "sequence_number", "date", "_corrupt_record"} <= set(df.columns)


def test_narrow_reads_still_flag_bad_records(spark, scratch):
    make_tree(scratch)
    selected = listing.select_feed_files(listing.list_objects(spark, scratch), 6, None)
    cols = ["source_path", "posting_id", "_corrupt_record"]
    whole = read_listed_files(spark, selected, NINE.raw_schema())
    narrow = whole.select(cols).where("_corrupt_record IS NOT NULL")
    assert sorted(r.posting_id or "" for r in narrow.collect()) == ["", "shape"]
    spread = read_listed_files(spark, selected, NINE.raw_schema(), spread=5)
    assert sorted(map(tuple, whole.select(cols).collect()), key=str) == sorted(
        map(tuple, spread.select(cols).collect()), key=str
    )


def test_scheduled_run_reads_selected_files_from_storage(spark, scratch):
    import datetime as dt

    from feedloom.plans.runs import scheduled_load
    from feedloom.sources.warehouse import Warehouse

    make_tree(scratch)
    target = Warehouse(path=f"{scratch}/wh")
    objects = listing.list_objects(spark, scratch)
    result = scheduled_load(
        spark, objects, None, target, NINE, f"{scratch}/run", as_of=dt.date(2023, 9, 15), spread=3
    )
    keys = sorted(r.posting_id for r in result.appended.collect())
    assert keys == sorted(f"{m}-{i}" for m in MONTHS[2:] for i in (0, 1))
    assert result.counts["corrupt"] == 2
    quarantined = spark.read.parquet(f"{scratch}/run/load/quarantine").collect()
    assert all(r.source_path.endswith("2023-08/part-0.jsonl.gz") for r in quarantined)


def test_command_line_load(spark, scratch):
    from feedloom.cli import main

    import tempfile

    make_tree(scratch)
    outside = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    contract_path = f"{outside}/contract"
    rows = [(c.name, c.position, c.raw_type, c.rule, c.rule_arg, c.target_type, c.max_length, c.nullable) for c in NINE.columns]
    spark.createDataFrame(
        rows,
        "column_name string, position int, raw_type string, rule string, rule_arg int, "
        "target_type string, max_length int, nullable boolean",
    ).write.parquet(contract_path)
    args = ["load", "--feed-root", scratch, "--contract", contract_path, "--warehouse", f"{outside}/wh",
            "--as-of", "2023-09-15", "--files", "all", "--ledger", f"{outside}/ledger"]
    counts = main(args, spark)
    assert counts["loaded"] == 18 and counts["corrupt"] == 2
    assert spark.read.parquet(f"{outside}/ledger").count() == 18
    assert main(args, spark)["loaded"] == 0
