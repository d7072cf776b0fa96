import datetime as dt

import pytest

from dropledger.operators import  tenancy


def test_staff_choose_and_clients_keep_their_own(spark):
    # made-up client map, users and requests for the test
    cmap = spark.createDataFrame(
        [(0, "acme-abcdefghij12", "Acme", ["A"], [], ["a@a.example"], True), (1, "beta", "Beta Co", ["B"], [], [], False)],
        "map_ordinal int, companyId string, name string, sql_keys array<string>, domains array<string>, emails array<string>, full_id boolean")
    users = spark.createDataFrame([(1, "s@hub-delivery.example", None), (2, "a@a.example", None), (3, "x@x.example", None)],
                                  "user_id long, email string, groups array<string>")
    asked = [
        (1, 1, "beta", None, "beta", "id"), (2, 1, None, "beta co.", "beta", "name"), (3, 1, "", "BETA", "beta", "name_as_id"),
        (4, 1, "acme-zzzzzzzzzzzz", "Acme", None, "not_found"), (5, 1, "", None, None, "choose"),
        (6, 2, "beta", None, "acme-abcdefghij12", "own"), (7, 3, "beta", None, None, "refused"), (8, 99, "beta", None, None, "refused"),
    ]
    requests = spark.createDataFrame([a[:4] for a in asked], "request_id long, user_id long, companyId string, companyName string")
    found = tenancy.resolve_dashboard_requests(requests, users, cmap).orderBy("request_id").collect()
    assert [(r["resolved"], r["outcome"]) for r in found] == [a[4:] for a in asked]
