"""Shuffle partitions of loads."""

from starloom import session
from starloom.plans import star
from starloom.sources.extract import assess_extract

from .lines import frame, line

PARTITIONS = "spark.sql.shuffle.partitions"


def test_partitions_follow_the_rows_and_are_set_back(spark):
    own = spark.conf.get(PARTITIONS)
    with session.partitions_for(spark, 10):
        assert spark.conf.get(PARTITIONS) == own
    with session.partitions_for(spark, 100 * session.ROWS_PER_PARTITION + 1):
        assert spark.conf.get(PARTITIONS) == "101"
    assert spark.conf.get(PARTITIONS) == own


def test_loads_shuffle_in_as_many_partitions_as_their_lines_need(spark, scratch, monkeypatch):
    seen = []
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 5)
    monkeypatch.setattr(star, "assess_extract", lambda raw: seen.append(spark.conf.get(PARTITIONS)) or assess_extract(raw))
    star.load_star(spark, frame(spark, [line(n) for n in range(40)]), scratch)
    star.load_star_incremental(spark, frame(spark, [line(1, quantity="7")]), scratch)
    assert seen == ["8", "8"]
