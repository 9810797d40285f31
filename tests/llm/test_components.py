"""Connected components of dense groups without one row per link and round."""

from __future__ import annotations

from parcelkit.llm.components import connected_components, few_links

GROUP, ROOTS = 2000, 30


def test_dense_group_shrinks_to_few_links(spark):
    dense = [(100 + i, r) for i in range(GROUP) for r in range(ROOTS) if (i + r) % 3]
    links = spark.createDataFrame([*dense, (9001, 9000), (9002, 9001)], "a long, b long")
    assert few_links(links).count() <= GROUP + 3 * ROOTS + 3
    found = dict(map(tuple, connected_components(links).collect()))
    want = {i: 0 for i in [*range(ROOTS), *range(100, 100 + GROUP)]}
    assert found == want | {9000: 9000, 9001: 9000, 9002: 9000}
