import pytest

from dropledger.operators import tenancy
from dropledger.plans import standard
from dropledger.sources.company_map import COMPANY_MAP_LOAD_SQL, load_company_map
from tests.compare import assert_same

CASES = [
    (standard.company_map_load, COMPANY_MAP_LOAD_SQL),
    (standard.ownership_conflicts, tenancy.OWNERSHIP_CONFLICTS_SQL),
    (standard.map_audit, tenancy.MAP_AUDIT_SQL),
    (standard.staff_name_lookup, tenancy.STAFF_NAME_LOOKUP_SQL),
    (standard.unmapped_partners, tenancy.UNMAPPED_PARTNERS_SQL),
    (standard.entitlements_build, tenancy.ENTITLEMENTS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_tenancy_matches_sql(spark, sf_dir, duck, run, sql):
    assert assert_same(run(spark, sf_dir), duck, sql) > 0


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_tenancy_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, run, sql):
    assert_same(run(spark, odd_dir), duck_odd, sql)


def test_isolation_holds_on_the_map(spark, sf_dir):
    assert standard.isolation_violations(spark, sf_dir).count() == 0


def _map(spark, rows):
    schema = "map_ordinal int, companyId string, name string, sqlKey array<string>, domains array<string>, emails array<string>"
    return load_company_map(spark.createDataFrame(rows, schema))


def test_entitlement_precedence(spark):
    # made-up client map and users for the test
    cmap = _map(spark, [
        (0, "acme-abcdefghij12", "Acme", ["ACME"], ["acme.example"], []),
        (1, "beta", "Beta Co", ["BETA"], ["@ACME.EXAMPLE"], ["boss@beta.example"]),
        (2, "gamma", "Gamma", ["G"], [], []),
    ])
    users = spark.createDataFrame([
        (1, " Boss@Beta.Example ", ["company_gamma"]),   # group beats email
        (2, "x@acme.example", None),                      # domain, first entry wins
        (3, "y@hub-delivery.example", ["company_beta"]),  # staff
        (4, "z@nowhere.example", ["company_acme-zzzzzzzzzzzz"]),  # twin of a full id: no match
        (5, "w@nowhere.example", ["company_betaco-123"]),  # slug of the name of a short handle
        (6, "boss@beta.example", []),                     # email
    ], "user_id long, email string, groups array<string>")
    got = {r["user_id"]: (r["companyId"], r["matched_by"]) for r in tenancy.entitlements(users, cmap).collect()}
    assert got == {
        1: ("gamma", "group"), 2: ("acme-abcdefghij12", "domain"), 3: (None, "staff"),
        4: (None, "none"), 5: ("beta", "group"), 6: ("beta", "email"),
    }
    assert tenancy.isolation_violations(cmap).count() == 0


def test_isolation_finds_a_leaking_map(spark):
    # made-up map: a short handle equal to the slug of another company's full id
    cmap = _map(spark, [
        (0, "acme", "Acme", ["ACME"], [], []),
        (1, "acme-abcdefghij12", "Acme Two", ["ACME2"], [], []),
    ])
    bad = tenancy.isolation_violations(cmap).collect()
    assert [(r["probe"], r["companyId"]) for r in bad] == [("own_id", "acme-abcdefghij12")] or \
        any(r["probe"] == "twin_id" for r in bad)


def test_company_directory_matches_sql(spark, sf_dir, duck):
    assert assert_same(standard.company_directory(spark, sf_dir), duck, tenancy.COMPANY_DIRECTORY_SQL) > 0


def test_id_creation_day(spark):
    from dropledger.functions.expr import id_created_on
    # made-up ids: base-36 of 1700000000000 ms (2023-11-14) is "loyw3v28"
    df = spark.createDataFrame([("acme-loyw3v28abcd",), ("acme",), ("acme-zzzzzzzzzzzz",), ("acme-00000001xx",)],
                               "id string")
    got = [r[0] for r in df.select(id_created_on("id")).collect()]
    assert str(got[0]) == "2023-11-14" and got[1] is None and got[2] is None and got[3] is None


def test_staff_requests(spark):
    # made-up map and staff requests for the test
    cmap = _map(spark, [
        (0, "acme-abcdefghij12", "Acme Beds", ["A"], [], []),
        (1, "acme-zyxwvutsrq98", "Acme Beds", ["A2"], [], []),
        (2, "bolt", "Bolt Co", ["B"], [], []),
    ])
    reqs = spark.createDataFrame([
        (1, "acme-zyxwvutsrq98", None),        # exact id
        (2, "", "ACME beds"),                  # by name: first entry
        (3, "acme-qqqqqqqqqq11", "Acme Beds"),  # full asked id and full entry ids: refused by name
        (4, None, "B-O-L-T"),                  # squashed companyId
        (5, None, "nobody"),
    ], "request_id int, asked_id string, asked_name string")
    got = {r["request_id"]: (r["companyId"], r["matched_by"])
           for r in tenancy.resolve_staff_requests(reqs, cmap).collect()}
    assert got == {1: ("acme-zyxwvutsrq98", "id"), 2: ("acme-abcdefghij12", "name"), 3: (None, "none"),
                   4: ("bolt", "id_text"), 5: (None, "none")}


def test_access_of_odd_identities(spark):
    """Made-up users: an address without '@' is no staff address, and a null group doesn't hide the others."""
    cmap = spark.createDataFrame(
        [(1, "acme", "Acme", ["K"], ["acme.example"], [], False)],
        "map_ordinal int, companyId string, name string, sql_keys array<string>, domains array<string>, emails array<string>, full_id boolean")
    users = spark.createDataFrame(
        [(1, "hub-delivery.example", None), (2, "a@x.example", [None, "company_acme"]), (3, "b@hub-delivery.example", [None])],
        "user_id long, email string, groups array<string>")
    got = {r["user_id"]: r["matched_by"] for r in tenancy.entitlements(users, cmap).collect()}
    assert got == {1: "none", 2: "group", 3: "staff"}


def test_client_maps_saved_as_json(spark):
    from dropledger.sources.company_map import load_json_map, unreadable_versions

    # maps made up for the test
    texts = [
        """[{"companyId": "a-1", "sqlKey": "Key A", "domains": ["@A.example", null], "emails": ["X@a.example"]},
            {"companyId": "b-1", "name": "B", "sqlKey": ["K1", null, "", " K2 "]}, {"companyId": "c-1"}, null, 5,
            {"companyId": 7, "name": null, "sqlKey": 42}, {"companyId": "d-1", "sqlKey": []}, {"companyId": "", "sqlKey": "x"},
            {"companyId": "e-1", "sqlKey": "[\\"x\\"]"}, {"companyId": "f-1", "sqlKey": null}, {"companyId": "g-1", "sqlKey": "K\\u00e9", "domains": null}]""",
        "[{'companyId': 'a'}]", '[{"companyId": "a"', '{"companyId": "a", "sqlKey": "k"}', None, "[]"]
    versions = spark.createDataFrame(list(enumerate(texts)), "version_id long, map_json string")
    found = [tuple(r) for r in load_json_map(versions).orderBy("version_id", "position").collect()]
    assert found == [
        (0, 0, "a-1", "a-1", ["Key A"], ["a.example"], ["x@a.example"]),
        (0, 1, "b-1", "B", ["K1", " K2 "], [], []),
        (0, 5, "7", "7", ["42"], [], []),
        (0, 6, "d-1", "d-1", [], [], []),
        (0, 8, "e-1", "e-1", ['["x"]'], [], []),
        (0, 10, "g-1", "g-1", ["K\u00e9"], [], []),
    ]
    assert sorted(r["version_id"] for r in unreadable_versions(versions).collect()) == [1, 2, 3, 4]
