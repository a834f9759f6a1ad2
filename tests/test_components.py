"""Connected components of links."""

from cadenza.operators.components import components


def test_components(spark):
    links = [(1, 2), (2, 3), (3, 9), (9, 8), (20, 21), (21, 22), (5, 5)] + [(100 + i, 101 + i) for i in range(40)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert {got[i] for i in (1, 2, 3, 9, 8)} == {1} and {got[i] for i in (20, 21, 22)} == {20}
    assert {got[100 + i] for i in range(41)} == {100} and 5 not in got
