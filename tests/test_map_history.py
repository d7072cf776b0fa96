"""Saved client maps: access over time against stepping through the versions one by one."""

import datetime as dt
import json
from collections import Counter

from dropledger.operators.map_history import company_link_groups, partner_access_history
from dropledger.plans import standard
from dropledger.sources.company_map import load_json_map, unreadable_versions


def stepped(versions, partners):
    """Runs of access, found by going through the versions in order."""
    texts = sorted((r["saved_at"], r["version_id"], r["map_json"]) for r in versions)
    rows, open_ = [], {}
    for saved_at, version, text in texts:
        try:
            found = json.loads(text or "")
        except ValueError:
            found = []
        seen, now = set(), set()
        for entry in found if isinstance(found, list) else []:
            company, keys = (entry.get("companyId"), entry.get("sqlKey")) if isinstance(entry, dict) else (None, None)
            if not company or keys in (None, "") or company in seen:
                continue
            seen.add(company)
            now |= {(company, str(k)) for k in (keys if isinstance(keys, list) else [keys]) if k not in (None, "")}
        for pair in set(open_) - now:
            rows.append([*pair, *open_.pop(pair), saved_at])
        for pair in now:
            open_[pair] = [open_[pair][0], version, open_[pair][2]] if pair in open_ else [version, version, saved_at]
    rows += [[*pair, *run, None] for pair, run in open_.items()]
    return sorted((*r, partners[r[1]]) for r in rows)


def test_access_history(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        versions = spark.read.parquet(f"{folder}/client_map_versions.parquet").collect()
        partners = Counter(r[0] for r in spark.read.parquet(f"{folder}/wms_orders.parquet").select("PartnerName").collect())
        want = stepped(versions, partners)
        assert sorted(map(tuple, standard.partner_access_history(spark, folder).collect())) == want
        assert any(r[5] is None for r in want) and any(r[5] for r in want)


def test_a_dropped_name_and_a_broken_map_end_access(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entry = lambda *keys: json.dumps([{"companyId": "acme", "sqlKey": list(keys)}, {"companyId": "acme", "sqlKey": "LATER"}])
    # made-up maps: B is dropped for a version, the fifth can't be read
    texts = [entry("A", "B", "A"), entry("A"), entry("A", "B"), entry("A", "B"), "[{", entry("B")]
    versions = spark.createDataFrame([(9 - n, day(n + 1), t) for n, t in enumerate(texts)], "version_id long, saved_at timestamp_ntz, map_json string")
    orders = spark.createDataFrame([("A",), ("A",), ("a",), (None,)], "PartnerName string")
    assert sorted(map(tuple, partner_access_history(versions, orders).collect()), key=str) == sorted([
        ("acme", "A", 9, 6, day(1), day(5), 2), ("acme", "B", 9, 9, day(1), day(2), 0), ("acme", "B", 7, 6, day(3), day(5), 0),
        ("acme", "B", 4, 4, day(6), None, 0)], key=str)


def test_json_must_be_whole(spark):
    entry = '{"companyId": "old", "sqlKey": "k", "companyId": "new"}'
    # made-up broken settings
    broken = [f"[{entry}] trailing", f"[{entry}]]", f"[{entry}]}}", f"[{entry}], [1]", f"[{entry}", "[{'companyId': 'a', 'sqlKey': 'k'}]", "[NaN]", entry, "", " ", "null", None]
    versions = spark.createDataFrame([*enumerate(broken), (90, f" [3, null, {entry}]\n"), (91, "[]")], "version_id long, map_json string")
    assert sorted(r["version_id"] for r in unreadable_versions(versions).collect()) == list(range(len(broken)))
    assert [(r["version_id"], r["position"], r["companyId"], r["sql_keys"]) for r in load_json_map(versions).collect()] == [(90, 2, "new", ["k"])]


def test_link_groups(spark, sf_dir):
    entries = load_json_map(spark.read.parquet(f"{sf_dir}/client_map_versions.parquet")).collect()
    near, members = {r["companyId"]: set() for r in entries}, {}
    for r in entries:
        for kind in ("sql_keys", "emails", "domains"):
            for m in set(r[kind]) - {""}:
                members.setdefault((r["version_id"], kind, m), set()).add(r["companyId"])
    for ids in members.values():
        for i in ids:
            near[i] |= ids - {i}
    want, left = [], set(near)
    while left:
        first = min(left)
        distance, edge = {first: 0}, [first]
        for i in edge:
            for j in near[i] - set(distance):
                distance[j] = distance[i] + 1
                edge.append(j)
        want += [(i, first, len(distance), len(near[i]), d) for i, d in distance.items()]
        left -= set(distance)
    assert sorted(map(tuple, standard.company_link_groups(spark, sf_dir).collect())) == sorted(want)
    assert max(w[4] for w in want) > 0


def test_a_chain_of_companies(spark):
    # made-up map in which each company shares a domain with the next
    text = json.dumps([{"companyId": f"c{i:02}", "sqlKey": f"K{i}", "domains": [f"@D{i}.example", f"d{i + 1}.example", ""]} for i in range(12)])
    versions = spark.createDataFrame([(1, text), (2, None)], "version_id long, map_json string")
    found = sorted(map(tuple, company_link_groups(versions).collect()))
    assert found == [(f"c{i:02}", "c00", 12, 1 if i in (0, 11) else 2, i) for i in range(12)]
