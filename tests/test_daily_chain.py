"""Jobs of the daily chain read what the earlier ones wrote."""

from contrail.operators import history
from contrail.sources.tables import read_table


def test_repeated_records_do_not_delay_themselves(spark, sf_small):
    flights = read_table(spark, sf_small, "flight_history").where("TailNum < 'N3'")
    once = sorted(history.tail_delay_propagation(flights.distinct()).collect())
    assert sorted(history.tail_delay_propagation(flights.unionByName(flights)).collect()) == once
