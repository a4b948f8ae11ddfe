"""Plain-Python statements of what the jobs compute, for comparison in tests.

Everything here is written for clarity over speed: rows are tuples, tables are
lists, and each rule is spelled out the way the job's documentation states it.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

CLIENT_FIELDS = ["id", "first_name", "last_name", "email", "gender", "country", "phone", "birthdate"]
FIN_FIELDS = ["id", "cc_t", "cc_n", "cc_mc", "a", "ac_t"]
CLIENT_HEADER = ",".join(CLIENT_FIELDS)
FIN_HEADER = ",".join(FIN_FIELDS)
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def load(folder: str, name: str) -> list[dict]:
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


def split_csv(line: str) -> list[str | None]:
    """Split one line at commas; a field starting with a quote runs to the closing quote."""
    fields: list[str | None] = []
    i, n = 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == "\\" and j + 1 < n and line[j + 1] == '"':
                    buf.append('"')
                    j += 2
                elif line[j] == '"':
                    j += 1
                    break
                else:
                    buf.append(line[j])
                    j += 1
            while j < n and line[j] != ",":
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            if j >= n:
                break
            i = j + 1
        else:
            j = line.find(",", i)
            if j < 0:
                fields.append(line[i:])
                break
            fields.append(line[i:j])
            i = j + 1
    return [f if f != "" else None for f in fields]


def read_long(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if LONG_MIN <= v <= LONG_MAX else None


def read_bool(text):
    if text is None:
        return None
    return {"true": True, "false": False}.get(text.lower())


def read_ts(text):
    if text is None:
        return None
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return dt.datetime.strptime(text, "%Y-%m-%d")
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}", text):
            return dt.datetime.strptime(text[:10] + " " + text[11:], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return None


READERS = {
    "clients": [read_long, None, None, None, None, None, None, read_ts],
    "financial": [read_long, None, read_long, None, read_bool, None],
}
FIELDS = {"clients": CLIENT_FIELDS, "financial": FIN_FIELDS}
HEADERS = {"clients": CLIENT_HEADER, "financial": FIN_HEADER}


def parse(line: str, feed: str):
    """(typed values, raw values, field count) of one data line."""
    raw = split_csv(line)
    width = len(FIELDS[feed])
    padded = (raw + [None] * width)[:width]
    typed = [r if fn is None else fn(v) for fn, v, r in zip(READERS[feed], padded, padded)]
    return typed, padded, len(raw)


def header_ok(header: str, feed: str) -> bool:
    names = [n.strip().lower() for n in header.split(",")]
    return ",".join(names) == HEADERS[feed]


def data_lines(lines, feed=None):
    return [
        r for r in lines
        if r["line_no"] > 1 and r["line"] != "" and (feed is None or r["feed"] == feed)
    ]


def scan(lines, feed):
    out = []
    for r in data_lines(lines, feed):
        typed, _, _ = parse(r["line"], feed)
        out.append((r["file_name"], r["line_no"], *typed))
    return out


def headers(lines):
    return {r["file_name"]: header_ok(r["line"], r["feed"]) for r in lines if r["line_no"] == 1}


def reason(r, ok_by_file):
    feed = r["feed"]
    if not ok_by_file.get(r["file_name"], False):
        return "bad_header"
    typed, raw, count = parse(r["line"], feed)
    if count != len(FIELDS[feed]):
        return "field_count"
    for name, t, v in zip(FIELDS[feed], typed, raw):
        if v is not None and t is None:
            return f"bad_{name}"
    return None


def quarantine(lines):
    ok = headers(lines)
    out = []
    for r in data_lines(lines):
        why = reason(r, ok)
        if why:
            out.append((r["file_name"], r["line_no"], r["feed"], r["line"], why))
    return out


def malformed(lines):
    out = []
    for r in data_lines(lines, "financial"):
        typed, raw, count = parse(r["line"], "financial")
        bad = count != 6 or any(
            raw[i] is not None and typed[i] is None for i in (0, 2, 4)
        )
        if bad:
            out.append((r["file_name"], r["line_no"], *typed))
    return out


def clean_versions(lines, feed):
    """Clean lines as (order key, typed row) with the delivery columns."""
    ok = headers(lines)
    out = []
    for r in data_lines(lines, feed):
        if reason(r, ok) is None:
            typed, _, _ = parse(r["line"], feed)
            order = (r["cut_at"], r["arrived_at"], r["file_name"], r["line_no"])
            out.append((order, tuple(typed)))
    return out


def upsert(stored, lines, feed, key_idx):
    fields = FIELDS[feed]
    latest = {}
    for row in stored:
        t = tuple(row[f] for f in fields)
        k = tuple(t[i] for i in key_idx)
        if any(x is None for x in k):
            continue
        latest.setdefault(k, ((0,), t))
    for order, t in clean_versions(lines, feed):
        k = tuple(t[i] for i in key_idx)
        if any(x is None for x in k):
            continue
        cur = latest.get(k)
        if cur is None or (1, order) > cur[0]:
            latest[k] = ((1, order), t)
    return latest


def history(lines):
    per = {}
    for order, t in clean_versions(lines, "clients"):
        if t[0] is None:
            continue
        k = (t[0], order[0])
        if k not in per or order[1:] > per[k][0]:
            per[k] = (order[1:], t)
    by_id = defaultdict(list)
    for (i, cut), (_, t) in per.items():
        by_id[i].append((cut, t))
    out = []
    for i, versions in by_id.items():
        versions.sort(key=lambda x: x[0])
        for n, (cut, t) in enumerate(versions):
            nxt = versions[n + 1][0] if n + 1 < len(versions) else None
            out.append((*t, cut, nxt))
    return out


def flag_changes(lines):
    per = {}
    for order, t in clean_versions(lines, "financial"):
        if t[0] is None or t[2] is None:
            continue
        k = (t[0], t[2], order[0])
        if k not in per or order[1:] > per[k][0]:
            per[k] = (order[1:], t[4])
    by_acc = defaultdict(list)
    for (i, n, cut), (_, a) in per.items():
        by_acc[(i, n)].append((cut, a))
    out = []
    for (i, n), states in by_acc.items():
        states.sort(key=lambda x: x[0])
        for prev, cur in zip(states, states[1:]):
            if prev[1] != cur[1]:
                out.append((i, n, cur[0], prev[1], cur[1]))
    return out


def contains_any(country, terms):
    if country is None:
        return False
    if not terms or any(t == "" for t in terms):
        return True
    up = country.upper()
    return any(t.upper() in up for t in terms)


def extract(clients, accounts, terms):
    by_id = defaultdict(list)
    for a in accounts:
        if a["id"] is not None:
            by_id[a["id"]].append(a)
    out = []
    for c in clients:
        if c["id"] is None or not contains_any(c["country"], terms):
            continue
        for a in by_id.get(c["id"], []):
            out.append((c["id"], c["email"], c["country"], a["cc_t"], a["cc_n"], a["cc_mc"], a["a"], a["ac_t"]))
    return out


def weekly(stored, lines, terms=("Poland", "France")):
    ok = headers(lines)
    kept = [r for r in lines if not r["file_name"].endswith("_resend.csv") and ok.get(r["file_name"], False)]
    client_versions = clean_versions(kept, "clients")
    base = {}
    for row in stored:
        t = tuple(row[f] for f in CLIENT_FIELDS)
        if t[0] is not None:
            base.setdefault(t[0], []).append(t)
    out = []
    fin = [(r["cut_at"], parse(r["line"], "financial")[0]) for r in data_lines(kept, "financial")]
    by_id = defaultdict(list)
    for order, t in client_versions:
        by_id[t[0]].append((order, t))
    for cut, f in fin:
        if f[0] is None:
            continue
        candidates = [(o, t) for o, t in by_id.get(f[0], []) if o[0] <= cut]
        if candidates:
            version = max(candidates, key=lambda x: x[0])[1]
        elif f[0] in base:
            if len({b for b in base[f[0]]}) > 1:
                continue  # any stored row may be shown; such ids are left out of the comparison
            version = base[f[0]][0]
        else:
            continue
        if contains_any(version[5], terms):
            out.append((cut, f[0], version[3], version[5], f[1], f[2], f[3], f[4], f[5]))
    return out


def components(accounts):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    holders = defaultdict(set)
    for a in accounts:
        if a["id"] is not None and a["cc_n"] is not None:
            holders[a["cc_n"]].add(a["id"])
    for ids in holders.values():
        if len(ids) < 2:
            continue
        ids = sorted(ids)
        for i in ids:
            parent.setdefault(i, i)
        for i in ids[1:]:
            ra, rb = find(ids[0]), find(i)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for i in parent:
        groups[find(i)].append(i)
    out = []
    for members in groups.values():
        for i in members:
            out.append((i, min(members), len(members)))
    return out


def multiset(rows) -> Counter:
    return Counter(tuple(r) for r in rows)


def membership_changes(stored, lines, terms=("Poland", "France")):
    start = {}
    for row in stored:
        if row["id"] is not None:
            start.setdefault(row["id"], set()).add(row["country"])
    per = {}
    for order, t in clean_versions(lines, "clients"):
        if t[0] is None:
            continue
        k = (t[0], order[0])
        if k not in per or order[1:] > per[k][0]:
            per[k] = (order[1:], t[5])
    by_id = defaultdict(list)
    for (i, cut), (_, country) in per.items():
        by_id[i].append((cut, country))
    out, ambiguous = [], set()
    for i, versions in by_id.items():
        versions.sort(key=lambda x: x[0])
        before = start.get(i, set())
        if len({contains_any(c, terms) for c in before}) > 1 or len(before) > 1:
            ambiguous.add(i)
        prev_country = next(iter(before)) if before else None
        prev_in = contains_any(prev_country, terms) if before else False
        for cut, country in versions:
            now_in = contains_any(country, terms)
            if now_in != prev_in:
                out.append((i, cut, prev_country, country, "entered" if now_in else "left"))
            prev_country, prev_in = country, now_in
    return out, ambiguous


def country_changes(lines):
    per = {}
    for order, t in clean_versions(lines, "clients"):
        if t[0] is None:
            continue
        k = (t[0], order[0])
        if k not in per or order[1:] > per[k][0]:
            per[k] = (order[1:], t[5])
    by_id = defaultdict(list)
    for (i, cut), (_, country) in per.items():
        by_id[i].append((cut, country))
    out = []
    for i, versions in by_id.items():
        versions.sort(key=lambda x: x[0])
        for prev, cur in zip(versions, versions[1:]):
            if prev[1] != cur[1]:
                out.append((i, cur[0], prev[1], cur[1]))
    return out


def late_corrections(clients, accounts, lines, days=7, terms=("Poland", "France")):
    """Both extracts of every cut, made one after the other and compared."""
    # Of differing stored rows with one key the smallest counts, NULL first; upsert takes the first.
    in_order = lambda rows, fields: sorted(rows, key=lambda r: [(r[f] is not None, r[f]) if r[f] is not None else (False,) for f in fields])
    clients, accounts = in_order(clients, CLIENT_FIELDS), in_order(accounts, FIN_FIELDS)

    def run(seen):
        merged = [
            [dict(zip(FIELDS[feed], t)) for _, t in upsert(stored, seen, feed, key).values()]
            for stored, feed, key in ((clients, "clients", [0]), (accounts, "financial", [0, 2]))
        ]
        return set(extract(*merged, terms))

    out = []
    for cut in sorted({r["cut_at"] for r in lines}):
        upto = [r for r in lines if r["cut_at"] <= cut]
        first = run([r for r in upto if r["arrived_at"] <= cut + dt.timedelta(days=days)])
        corrected = run(upto)
        out += [(cut, "added", *row) for row in corrected - first] + [(cut, "removed", *row) for row in first - corrected]
    return out


def reordered_clients(lines):
    """Clean lines of client files whose header holds the declared names in another order."""
    order = {}
    for r in lines:
        if r["line_no"] == 1 and r["feed"] == "clients":
            names = [n.strip().lower() for n in r["line"].split(",")]
            if sorted(names) == sorted(CLIENT_FIELDS) and names != CLIENT_FIELDS:
                order[r["file_name"]] = names
    out = []
    for r in data_lines(lines, "clients"):
        names = order.get(r["file_name"])
        raw = split_csv(r["line"])
        if names and len(raw) == len(names):
            named = dict(zip(names, raw))
            typed = [v if read is None else read(v) for read, v in zip(READERS["clients"], (named[f] for f in CLIENT_FIELDS))]
            if all(t is not None or named[f] is None for f, t in zip(CLIENT_FIELDS, typed)):
                out.append((r["file_name"], r["line_no"], r["cut_at"], *typed))
    return out


def smallest_first(rows, fields):
    """Rows column by column, NULL first, so that ``upsert`` takes the smallest stored row of a key."""
    return sorted(rows, key=lambda r: [(r[f] is not None, r[f]) if r[f] is not None else (False,) for f in fields])


def fold(text):
    return (text or "").strip().upper()


def portfolio(clients, accounts, lines):
    """Both tables merged anew for every cut, and counted."""
    clients, accounts = smallest_first(clients, CLIENT_FIELDS), smallest_first(accounts, FIN_FIELDS)
    out = []
    for cut in sorted({r["cut_at"] for r in lines}):
        seen = [r for r in lines if r["cut_at"] <= cut]
        people = {k[0]: t for k, (_, t) in upsert(clients, seen, "clients", [0]).items()}
        held = defaultdict(list)
        for (i, _), (_, t) in upsert(accounts, seen, "financial", [0, 2]).items():
            held[fold(people[i][5]) if i in people else ""].append((i, t[4]))
        out += [(cut, c, len(x), sum(a is True for _, a in x), len({i for i, _ in x})) for c, x in held.items()]
    return out


def statistics(clients, accounts, lines, smallest):
    """Every client put by itself into the most detailed group that is large enough."""
    people = upsert(smallest_first(clients, CLIENT_FIELDS), lines, "clients", [0])
    held = defaultdict(list)
    for (i, _), (_, t) in upsert(smallest_first(accounts, FIN_FIELDS), lines, "financial", [0, 2]).items():
        held[i].append(t[4])
    left = {k[0]: (fold(t[5]), fold(t[4]), t[7] and t[7].year) for k, (_, t) in people.items()}
    out = []
    for detail in (3, 2, 1, 0):
        groups = defaultdict(list)
        for i, known in left.items():
            groups[known[:detail]].append(i)
        for known, ids in groups.items():
            if len(ids) >= smallest:
                flags = [a for i in ids for a in held[i]]
                out.append((detail, *known, *[None] * (3 - detail), len(ids), len(flags), sum(a is True for a in flags)))
                for i in ids:
                    del left[i]
    return out


def withdrawals(clients, lines):
    """The client table merged anew without each delivery, compared with the whole one."""
    lines = [r for r in lines if r["feed"] == "clients"]
    clients = smallest_first(clients, CLIENT_FIELDS)
    texts, arrived = defaultdict(list), {}
    for r in lines:
        texts[r["file_name"]].append((r["line_no"], r["line"]))
        arrived[r["file_name"]] = r["arrived_at"]
    copies = defaultdict(list)
    for name in sorted(texts, key=lambda n: (arrived[n], n)):
        copies[tuple(sorted(texts[name]))].append(name)
    whole = {k: t for k, (_, t) in upsert(clients, lines, "clients", [0]).items()}
    out = []
    for names in copies.values():
        kept = {k: t for k, (_, t) in upsert(clients, [r for r in lines if r["file_name"] not in names], "clients", [0]).items()}
        for k, t in whole.items():
            if k not in kept:
                out.append((names[0], k[0], "removed", *[None] * 7))
            elif kept[k] != t:
                out.append((names[0], k[0], "reverted", *kept[k][1:]))
    return out
