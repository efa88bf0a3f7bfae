"""The people import file holds what the job returns, under the import's headers."""

import csv

from oracle import data_dir
from syncframe.plans.expense import PEOPLE_HEADERS, people_import_file
from syncframe.sources.sinks import read_csv


def test_people_import_file_reads_back(spark, tmp_path):
    rows = people_import_file(spark, data_dir("odd"), out_dir=str(tmp_path))
    path = next(tmp_path.glob("people_import_file/*/people.csv"))
    back = read_csv(spark, str(path))
    assert back.columns == list(PEOPLE_HEADERS.values())
    order = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    assert order(back) == order(rows.select(*PEOPLE_HEADERS))
    with next(path.glob("*.csv")).open(encoding="utf-8", newline="") as file:
        assert next(csv.reader(file)) == list(PEOPLE_HEADERS.values())
    assert rows.where("cost_center like '% – %'").count() > 0 and {r.sal for r in rows.select("sal").distinct().collect()} == {"Salaried", "Hourly"}
