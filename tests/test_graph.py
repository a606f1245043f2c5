"""Connected components over chains, stars, loops and repeated links."""

from dossier.operators import graph


def components(spark, links):
    df = spark.createDataFrame(links, "a long, b long")
    return {r.node: r.component for r in graph.connected_components(df, "a", "b").collect()}


def test_small_graphs(spark):
    links = [(5, 3), (3, 9), (9, 5), (9, 5), (20, 21), (7, 7), (3, 3), (None, 4), (22, 21)]
    assert components(spark, links) == {3: 3, 5: 3, 9: 3, 20: 20, 21: 20, 22: 20, 7: 7}
    assert components(spark, []) == {}


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    real = graph.checkpointed
    monkeypatch.setattr(graph, "checkpointed", lambda df: rounds.append(1) or real(df))
    order = [(i * 7919) % 1001 for i in range(1001)]
    found = components(spark, list(zip(order, order[1:])))
    assert found == {n: 0 for n in range(1001)}
    assert len(rounds) <= 20


def test_crosswalk_clusters(spark):
    entries = [(1, 100), (2, 100), (2, 200), (3, 200), (4, None), (5, 1), (5, 1)]
    df = spark.createDataFrame(entries, "company_key long, company_id long")
    rows = {tuple(r) for r in graph.crosswalk_components(df).collect()}
    assert rows == {(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 0), (5, 5, 1, 1)}
