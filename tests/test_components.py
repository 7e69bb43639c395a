from orderlens.operators.components import connected_components


def test_a_long_chain_is_one_component(spark):
    # Member i shares group i with member i + 1; the other members stand alone.
    chain = [(m, g) for g in range(1000) for m in (g, g + 1)]
    alone = [(5000 + i, 5000 + i) for i in range(3)]
    df = spark.createDataFrame([((m * 7919) % 10007, g) for m, g in chain + alone], "m long, g long")
    got = {r["m"]: r["component"] for r in connected_components(df, "m", "g").collect()}
    assert len(got) == 1004
    assert len({got[(m * 7919) % 10007] for m in range(1001)}) == 1 and len(set(got.values())) == 4
