import hashlib
import re

from strandline.plans.landed_reports import synthetic_flags
from strandline.plans.messages import landed_records
from strandline.sources.tables import read_table


def _pseudonym(v):
    return str(int(hashlib.md5(v.encode("utf-8")).hexdigest(), 16))


def test_synthetic_flags_match_brute_force(spark, small_dir):
    names = read_table(spark, small_dir, "fallback_names").collect()
    surnames = [r.surname for r in read_table(spark, small_dir, "fallback_surnames").collect()]
    places = read_table(spark, small_dir, "fallback_locations").collect()
    people = {}
    for n in names:
        for s in surnames:
            people[(f"{n.title}. {n.first_name} {s}", n.gender)] = f"{n.first_name.lower()}.{s.lower()}"
    spots = {(p.city, p.country, _pseudonym(p.postcode), float(p.latitude), float(p.longitude)): p.street
             for p in places}
    want = {}
    for r in landed_records(spark, small_dir).collect():
        ok = False
        prefix = people.get((r.name, r.gender))
        street = spots.get((r.city, r.nation, r.zip, r.latitude, r.longitude))
        if prefix and street and r.email and r.address:
            m = re.fullmatch(re.escape(prefix) + r"([1-9]\d)@example\.com", r.email)
            a = re.fullmatch(r"([1-9]\d{0,2}), " + re.escape(street), r.address)
            ok = bool(m and a)
        want[(r.partition, r.offset)] = ok
    got = {(r.partition, r.offset): r.synthetic for r in synthetic_flags(spark, small_dir).collect()}
    assert got == want
    assert any(want.values())
