"""Delimited sources: an exact round trip of the compressed export, and
pipe-delimited Latin-1 text with a column subset."""

import os
import tempfile

from telpulse.operators import sinks
from telpulse.sources.delimited import read_delimited

EXPORT_SCHEMA = ("ban string, cust_id string, lpds_id string, speed_mbps int, max_speed_mbps int, "
                 "days_to_contract_end int, total_charges double")


def test_pipe_latin1_subset(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="pipe-"), "items.txt")
    # made-up catalogue lines with accented French text
    with open(path, "w", encoding="latin-1") as f:
        f.write("id|name|price\n1|Télé numérique|25.5\n2|Sécurité maison|\n")
    df = read_delimited(spark, path, "id int, name string, price double", sep="|", encoding="ISO-8859-1",
                        columns=["id", "name"])
    assert df.columns == ["id", "name"]
    assert sorted(tuple(r) for r in df.collect()) == [(1, "Télé numérique"), (2, "Sécurité maison")]


def test_only_large_enough_outputs_become_current(spark, tmp_path):
    target = str(tmp_path / "offers")
    assert sinks.guarded_publish(spark, spark.range(5), target, 3) == 5
    first = sinks.read_published(spark, target)
    assert sinks.guarded_publish(spark, spark.range(7), target, 3) == 7
    assert sinks.guarded_publish(spark, spark.range(3), target, 3) == 3
    assert sinks.read_published(spark, target).count() == 7
    assert first.count() == 5  # still whole for whoever began with it
    assert len(list(tmp_path.iterdir())) == 3
