import csv
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from lodgemart.sinks.csv import read_csv, write_csv
from tests.support.compare import assert_rows
from tests.support.sources import at, day

# Synthetic edge cases for CSV writers and readers.
TEXTS = [
    None,
    "",
    " ",
    " 007 ",
    "NA",
    "null",
    "\\N",
    "\\\\N",
    '"',
    '""',
    '"a",b',
    "a\\",
    '\\"',
]
TEXTS += [
    "#note",
    "a\nb",
    "a\r\nb",
    "\r",
    "\n",
    "\0",
    "\ufeffmark",
    "e\u0301😀",
    "x" * 50_000,
]


def round_trip(df, output_dir):
    write_csv(df, str(output_dir / "export"), rows_per_file=500)
    return read_csv(df.sparkSession, str(output_dir / "export"), df.schema)


def test_round_trip_preserves_edge_case_strings(spark, tmp_path):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices('"\\N,\n\r a', k=rng.randint(1, 5))) for _ in range(2000)
    ]
    texts = TEXTS + random_texts
    df = spark.createDataFrame(zip(texts, reversed(texts)), "first string, last string")
    assert_rows(round_trip(df, tmp_path), df.collect())


def test_round_trip_preserves_types_and_precision(spark, tmp_path):
    schema = "a long, b double, c boolean, d date, e timestamp_ntz, f array<string>"
    scalar_values = (
        2**63 - 1,
        0.1 + 0.2,
        False,
        day("0987-06-05"),
        at("2024-09-08 00:30:00.000001"),
    )
    df = spark.createDataFrame(
        [(*scalar_values, ["", None, 'a,"b"']), (None,) * 6], schema
    )
    loaded_df = round_trip(df, tmp_path)
    assert loaded_df.dtypes == df.dtypes
    assert loaded_df.orderBy("a").collect() == df.orderBy("a").collect()


def test_output_is_readable_by_standard_csv_reader(spark, tmp_path):
    df = spark.createDataFrame(
        [('a,"b"\nc\\', 7, None)], "name string, number int, none int"
    )
    write_csv(df.coalesce(1), str(tmp_path / "export"))
    (csv_path,) = (tmp_path / "export").glob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["name", "number", "none"],
            ['a,"b"\nc\\', "7", "\\N"],
        ]


@pytest.mark.parametrize("content", ["number,name\n1,2\n", "name,number\na,seven\n"])
def test_read_raises_on_mismatched_header_or_malformed_value(spark, tmp_path, content):
    (tmp_path / "part.csv").write_text(content)
    with pytest.raises(Py4JJavaError):
        read_csv(
            spark, str(tmp_path), StructType.fromDDL("name string, number int")
        ).collect()
