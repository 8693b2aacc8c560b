"""Connected components against a plain walk over random links."""

import random

from rostermill.operators.components import components


def test_components_of_random_links(spark):
    pick = random.Random(2)
    links = [(pick.randrange(300), pick.randrange(300)) for _ in range(150)] + [(1000 + i, 1001 + i) for i in range(30)] + [(5, 5)]
    least = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in least:
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    got = components(spark.createDataFrame(links + links[:9], "a long, b long")).collect()
    assert len(got) == len(least) and dict(map(tuple, got)) == least


def test_text_nodes_and_no_links(spark):
    links = spark.createDataFrame([("b", "c"), ("c", "a")], "a string, b string")
    assert dict(map(tuple, components(links).collect())) == {"a": "a", "b": "a", "c": "a"}
    assert components(links.where("a = b")).count() == 0
