from dropledger.operators import matching
from dropledger.plans import standard
from tests.compare import assert_same


def test_matching_matches_brute_force_sql(spark, sf_dir, duck):
    assert assert_same(standard.partner_name_matching(spark, sf_dir), duck, matching.PARTNER_NAME_MATCHING_SQL) > 0


def test_matching_on_odd_rows(spark, odd_dir, duck_odd):
    assert_same(standard.partner_name_matching(spark, odd_dir), duck_odd, matching.PARTNER_NAME_MATCHING_SQL)


def test_scores_on_hand_made_names(spark):
    # made-up partner names and companies for the test
    orders = spark.createDataFrame(
        [("Market Furniture Ltd",), ("Market Furniture Ltd",), ("The Building Co",), ("HOUSEHOLD",),
         ("Machinery Direct",), (None,), ("",)],
        "PartnerName string",
    )
    cmap = spark.createDataFrame(
        [(0, "a", "Market Furniture Ltd"), (1, "b", "Hold Supplies"), (2, "c", "Mach"), (3, "d", "Nothing Here")],
        "map_ordinal int, companyId string, name string",
    )
    got = {(r["map_ordinal"], r["partner"]): (r["score"], r["strong"])
           for r in matching.match_partners(orders, cmap).collect()}
    assert got[(0, "Market Furniture Ltd")] == (1.0, True)
    assert got[(1, "HOUSEHOLD")] == (0.5, False)
    assert got[(2, "Machinery Direct")] == (1.0, True)
    assert not any(k[0] == 3 for k in got)
