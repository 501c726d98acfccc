"""Reading delivered CSV files, and the store helpers."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from reelstar.sources import feed
from reelstar.sources.feed import read_feed_csv
from reelstar.sources.sinks import ensure_column, holds_data, update_by_key, write_once

# Made-up catalogue lines: columns in another order, an extra column, a quoted
# line break, doubled quotes and missing-value tokens.
CSV_A = (
    'description,title,type,extra,director,cast,country,date_added,release_year,rating,duration,listed_in\n'
    '"Says ""hi"", then\nleaves",Alpha,Movie,x,Dee Ray,"Sam Stone, Ana Lima",Brazil,"March 1, 2019",1990,PG,90 min,"Drama, Comedy"\n'
    'plain,Beta,TV Show,y,,NA,N/A, N/A,2018.0,NR,9 min,Crime\n'
)
CSV_B = (
    'title,type,director,cast,country,date_added,release_year,rating,duration,listed_in,description\n'
    'Gamma,Movie,,Bob Reed,Japan,2020-03-09,2001,R,1h30,,"multi\nline\ntext"\n'
)


@pytest.fixture
def feed_dir(tmp_path):
    (tmp_path / "a_first.csv").write_text(CSV_A, encoding="utf-8")
    (tmp_path / "b_second.csv").write_text(CSV_B, encoding="utf-8")
    return str(tmp_path)


def test_read_feed_csv(spark, feed_dir):
    rows = {r.title: r for r in read_feed_csv(spark, feed_dir).collect()}
    assert set(rows) == {"Alpha", "Beta", "Gamma"}
    assert rows["Alpha"].description == 'Says "hi", then\nleaves'
    assert rows["Alpha"].cast == "Sam Stone, Ana Lima"
    assert rows["Beta"].cast is None and rows["Beta"].country is None
    assert rows["Beta"].date_added == " N/A"
    assert rows["Beta"].director is None
    assert rows["Gamma"].description == "multi\nline\ntext"
    assert rows["Gamma"].listed_in is None
    order = sorted((r.row_pos, r.title) for r in rows.values())
    assert order == [(0, "Alpha"), (1, "Beta"), (2, "Gamma")]


def test_write_once_and_helpers(spark, tmp_path):
    target = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    assert not holds_data(spark, target)
    assert write_once(spark, df.where("k = 2"), target)
    assert not write_once(spark, df, target)
    assert [tuple(r) for r in spark.read.parquet(target).collect()] == [(2, "b")]
    assert ensure_column(df, "v").columns == ["k", "v"]
    assert ensure_column(df, "g").columns == ["k", "v", "g"]
    updates = spark.createDataFrame([(2, "z"), (3, "w")], "uk long, nv string")
    got = sorted(tuple(r) for r in update_by_key(df, F.col("k"), updates, "uk", "v", "nv").collect())
    assert got == [(1, "a"), (2, "z")]


def test_read_feed_csv_without_multiline(spark, tmp_path):
    # Made-up single-line rows, so the files may be split.
    text = "title,cast,duration\nOne,\"A B, C D\",90 min\nTwo,,NA\n"
    (tmp_path / "f.csv").write_text(text, encoding="utf-8")
    rows = sorted((r.row_pos, r.title, r.cast, r.duration) for r in read_feed_csv(spark, str(tmp_path), multiline=False).collect())
    assert rows == [(0, "One", "A B, C D", "90 min"), (1, "Two", None, None)]


def test_csv_records_need_no_package_on_executors(tmp_path):
    (tmp_path / "function").write_bytes(cloudpickle.dumps(feed._fields_by_header()))
    # Run as an executor that has Spark and Arrow, but not this package.
    code = """
import pickle, sys
import pyarrow as pa
assert sys.argv[2] not in sys.path
names = sys.argv[3:]
rows = pa.RecordBatch.from_arrays([pa.array(["f", "f"]), *(pa.array([n, n.upper()]) for n in names)], ["file", *names])
(got,) = pickle.load(open(sys.argv[1], "rb"))([rows])
assert got.to_pylist() == [{"file_path": "f", "place": 0} | {n: n.upper() for n in names}], got
assert "reelstar" not in sys.modules
"""
    root = feed.__file__.rsplit("/reelstar/", 1)[0]
    done = subprocess.run([sys.executable, "-I", "-c", code, str(tmp_path / "function"), root, *reversed(feed.CATALOG_FIELDS)],
                          capture_output=True, text=True, cwd=tmp_path)
    assert done.returncode == 0, done.stderr
