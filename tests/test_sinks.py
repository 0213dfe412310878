"""Written logs come back as they were."""

from __future__ import annotations

from civicflow import sinks


def test_csv_keeps_text_verbatim(spark, tmp_path):
    # Made-up texts with everything that CSV treats specially.
    texts = [None, "", " spaced ", "a,b", 'a "quoted" word', "two\nlines", "carriage\rreturn", "both\r\n", "back\\slash", '\\"', "#x"]
    rows = [(i, t, None if i % 2 else i / 3) for i, t in enumerate(texts)]
    schema = "id long, text string, value double"
    sinks.write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "log"))
    assert sorted(map(tuple, sinks.read_csv(spark, str(tmp_path / "log"), schema).collect())) == rows
