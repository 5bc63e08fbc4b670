"""Source folders and bronze objects read in small batches return every file exactly once."""

import os
import tempfile

from tidewater.sources import bronze, folders


def _tree(root):
    """A source tree with awkward names, an empty file, a sub-folder, a linked file and a link that leads nowhere."""
    files = {
        ("A", f"part-{i:03d}.csv"): f"id,name\n{i},row {i}\n".encode() * (i % 4) for i in range(40)
    }
    files[("A", "_leading.csv")] = b"x"
    files[("A", ".hidden.csv")] = b"y"
    files[("A", "with:colon.csv")] = b"z\n"
    files[("B", "only.csv")] = "café\n".encode("utf-8")
    for (pipeline, name), data in files.items():
        os.makedirs(os.path.join(root, pipeline), exist_ok=True)
        with open(os.path.join(root, pipeline, name), "wb") as fh:
            fh.write(data)
    os.makedirs(os.path.join(root, "A", "nested"))
    with open(os.path.join(root, "A", "nested", "inner.csv"), "wb") as fh:
        fh.write(b"skipped")
    files[("B", ".tmp-kept.csv")] = b"kept"
    with open(os.path.join(root, "B", ".tmp-kept.csv"), "wb") as fh:
        fh.write(b"kept")
    os.symlink(os.path.join(root, "B", "only.csv"), os.path.join(root, "B", "linked.csv"))
    files[("B", "linked.csv")] = files[("B", "only.csv")]
    os.symlink(os.path.join(root, "nowhere"), os.path.join(root, "B", "broken.csv"))
    long = "顧客" * 40 + ".csv"
    files[("B", long)] = b"long name"
    with open(os.path.join(root, "B", long), "wb") as fh:
        fh.write(b"long name")
    os.makedirs(os.path.join(root, "C"))
    return files


def test_read_folders_in_small_batches(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-")
    expected = _tree(root)
    monkeypatch.setattr(folders, "LISTED_ROWS", 3)
    monkeypatch.setattr(folders, "OUTPUT_BATCH_BYTES", 16)
    rows = folders.read_folders(spark, root).collect()
    got = [((r["pipeline_name"], r["file_name"]), bytes(r["content"])) for r in rows]
    assert len(got) == len(expected)
    assert dict(got) == expected


def test_read_objects_in_small_batches(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-")
    expected = _tree(os.path.join(root, "source"))
    files = folders.read_folders(spark, os.path.join(root, "source"))
    bronze.land(files, os.path.join(root, "bronze"))
    monkeypatch.setattr(bronze, "OUTPUT_BATCH_BYTES", 16)
    listed = bronze.listing(spark, os.path.join(root, "bronze"))
    missing = spark.createDataFrame(
        [("A", "gone.csv", os.path.join(root, "bronze", "A", "f-gone.csv.gz"))],
        "pipeline_name string, file_name string, object_path string",
    )
    objects = listed.select("pipeline_name", "file_name", "object_path").unionByName(missing)
    rows = bronze.read_objects(objects, parallelism=2).collect()
    got = {(r["pipeline_name"], r["file_name"]): r for r in rows}
    assert len(rows) == len(expected) + 1
    assert {k: bytes(r["content"]) for k, r in got.items() if k != ("A", "gone.csv")} == expected
    assert got[("A", "gone.csv")]["content"] is None and got[("A", "gone.csv")]["error"]


def test_a_folder_is_read_by_as_many_tasks_as_shuffles_have(spark, shares):
    root = tempfile.mkdtemp(prefix="run-")
    _tree(root)
    spark.conf.set("spark.sql.shuffle.partitions", "30")
    try:
        folders.read_folders(spark, root)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert shares[-1] == 30
