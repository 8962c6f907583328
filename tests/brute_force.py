"""A plain-Python, row-by-row model of the import, used only to check the Spark jobs.

It follows the business rules literally: one visited set, a depth-first
walk per top-level animal in file order, then cleaning and reconciliation
with dictionaries. It is meant for small tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(?:Z|[+-]\d{2}:\d{2})?)?")
FIRST_DAY, LAST_DAY = dt.date(1677, 9, 22), dt.date(2262, 4, 11)


def text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def parse_date(value, check_range=True):
    if not isinstance(value, str):
        return None
    m = ISO.fullmatch(value)
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac = m.groups()
    try:
        out = dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0),
                          int((frac or "")[:6].ljust(6, "0")))
    except ValueError:
        return None
    if check_range and not (FIRST_DAY <= out.date() <= LAST_DAY):
        return None
    return out


def normalize(value):
    return ("" if value is None else value).strip().upper()


def identifier(node):
    if not isinstance(node, dict) or not node:
        return None
    rgd, rgn = text(node.get("Rgd")), text(node.get("Rgn"))
    return rgd if rgd not in (None, "") else rgn


def is_node(value):
    return isinstance(value, dict) and len(value) > 0


def classify(doc):
    try:
        value = json.loads(doc)
    except ValueError:
        return "malformed", None
    if is_node(value):
        return "object", value
    if value is None or value == {}:
        return "empty", None
    return "other", None


def elements(docs):
    """docs: iterable of (batch_file, root_pos, doc). Returns {(file, pos): (status, value)}."""
    out = {}
    for batch_file, root_pos, doc in docs:
        out.setdefault((batch_file, root_pos), classify(doc))
    return out


def accepted_files(elems):
    files = {}
    for (f, _), (status, _) in elems.items():
        files.setdefault(f, f.endswith(".json"))
        if status == "malformed":
            files[f] = False
    return {f for f, ok in files.items() if ok}


def visit_key(node):
    ident = identifier(node)
    if ident not in (None, ""):
        return ident
    name = "SEM_NOME" if "Nome" not in node else ("None" if node["Nome"] is None else text(node["Nome"]))
    date = "" if "DataNascimento" not in node else ("None" if node["DataNascimento"] is None else text(node["DataNascimento"]))
    return f"TEMP_{name}_{date}"


def record(batch_file, root_pos, path, node):
    return {
        "batch_file": batch_file, "root_pos": root_pos, "path": path,
        "RGN": text(node.get("Rgn")), "RGD": text(node.get("Rgd")) or None, "RGD_raw": text(node.get("Rgd")),
        "nome": text(node.get("Nome")), "sexo": text(node.get("Sexo")),
        "dataNascimento": text(node.get("DataNascimento")),
        "paiId": identifier(node.get("Pai")), "maeId": identifier(node.get("Mae")),
        "visit_key": visit_key(node),
    }


def roots(docs):
    elems = elements(docs)
    ok = accepted_files(elems)
    keys = sorted((k for k, (s, _) in elems.items() if s == "object" and k[0] in ok),
                  key=lambda k: (k[0].encode("utf-8"), k[1]))
    return [(k[0], k[1], elems[k][1]) for k in keys]


def flatten(docs):
    rows = []

    def walk(f, p, path, node):
        rows.append(record(f, p, path, node))
        for step, key in (("0", "Pai"), ("1", "Mae")):
            if is_node(node.get(key)):
                walk(f, p, path + step, node[key])

    for f, p, node in roots(docs):
        walk(f, p, "", node)
    return rows


def traverse(docs):
    """Kept occurrences with pruning: one visited set over all roots in order."""
    rows, visited = [], set()

    def walk(f, p, path, node):
        if not is_node(node):
            return
        key = visit_key(node)
        if key in visited:
            return
        visited.add(key)
        rows.append(record(f, p, path, node))
        walk(f, p, path + "0", node.get("Pai"))
        walk(f, p, path + "1", node.get("Mae"))

    for f, p, node in roots(docs):
        walk(f, p, "", node)
    return rows


def clean(rows):
    """Staging rows from flat rows already in visit order; returns (rows, invalid date count)."""
    staged, seen, invalid = [], set(), 0
    for r in rows:
        rgd = r["RGD"] or None
        ident = rgd if rgd is not None else r["RGN"]
        if ident is None:
            continue
        date = parse_date(r["dataNascimento"])
        if date is None:
            invalid += 1
            continue
        nome = normalize(r["nome"])
        if (ident, nome) in seen:
            continue
        seen.add((ident, nome))
        if ident == "nan":
            continue
        staged.append({"RGN": r["RGN"], "RGD": rgd, "nome": nome, "sexo": normalize(r["sexo"]),
                       "dataNascimento": date, "paiId": r["paiId"], "maeId": r["maeId"],
                       "identificador": ident, "batch_file": r["batch_file"]})
    return staged, invalid


def reconcile(staged, registry, with_id=False):
    """Divergence rows as tuples; registry rows are dicts with the registry columns."""
    index = {}
    for r in registry:
        rgd = r["RGD"]
        ident = rgd if rgd not in (None, "") else r["RGN"]
        index.setdefault((ident, normalize(r["nome"])), []).append(r)
    out = []
    for s in staged:
        for r in index.get((s["identificador"], s["nome"]), []):
            a = r["dataNascimento"].date() if r["dataNascimento"] is not None else None
            b = s["dataNascimento"].date() if s["dataNascimento"] is not None else None
            dflag = 0 if a == b else 1
            sb = normalize(r["sexo"])
            sflag = 0 if sb == s["sexo"] else 1
            if dflag or sflag:
                label = "; ".join(x for x, f in (("DataNascimento", dflag), ("Sexo", sflag)) if f)
                row = (s["identificador"], s["nome"], a, sb, b, s["sexo"], dflag, sflag, label)
                out.append(row + (r["animal_id"],) if with_id else row)
    return out


def unit_draw(*parts):
    digest = hashlib.md5(":".join(str(p) for p in parts).encode("utf-8")).hexdigest()
    return int(digest[:8], 16) / 2 ** 32


def distinct_docs(rows):
    """rows: (batch_file, root_pos, ...) tuples; the first copy of each key."""
    seen, out = set(), []
    for r in rows:
        if (r[0], r[1]) not in seen:
            seen.add((r[0], r[1]))
            out.append(r)
    return out


def streaming_first_seen(docs_with_time):
    """docs: (batch_file, root_pos, received_at, doc). First copy per visit key, no pruning, no file check."""
    best = {}
    for f, p, received, doc in distinct_docs(docs_with_time):
        status, value = classify(doc)
        if status != "object":
            continue
        stack = [("", value)]
        while stack:
            path, node = stack.pop()
            rec = record(f, p, path, node)
            order = (received, f.encode(), p, path.encode())
            if rec["visit_key"] not in best or order < best[rec["visit_key"]][0]:
                best[rec["visit_key"]] = (order, rec, received)
            for step, key in (("0", "Pai"), ("1", "Mae")):
                if is_node(node.get(key)):
                    stack.append((path + step, node[key]))
    return best


def sequential_import(docs, manifest, registry):
    """docs: (batch_file, root_pos, doc); manifest: {file: submitted_at}. Appended rows as (file, key...)."""
    elems = elements(docs)
    ok = accepted_files(elems)
    index = set()
    for r in registry:
        rgd = r["RGD"]
        index.add((rgd if rgd not in (None, "") else r["RGN"], normalize(r["nome"])))
    appended = []
    for f in sorted((f for f in ok if f in manifest), key=lambda f: (manifest[f], f.encode())):
        staged, _ = clean(traverse([d for d in docs if d[0] == f]))
        for s in staged:
            key = (s["identificador"], s["nome"])
            if key not in index:
                index.add(key)
                appended.append((f, s["identificador"], s["nome"], s["sexo"], s["dataNascimento"], s["RGN"], s["RGD"],
                                 s["paiId"], s["maeId"]))
    return appended


def inject(docs, seed=0, date_rate=0.2, sex_rate=0.1):
    """Altered (batch_file, root_pos, doc) and the per-field change counts."""
    out, changed = [], {"DataNascimento": 0, "Sexo": 0}
    for f, p, doc in distinct_docs(docs):
        status, value = classify(doc)
        if status != "object":
            out.append((f, p, doc))
            continue
        value = dict(value)
        old = value.get("DataNascimento")
        if unit_draw(seed, "DataNascimento", f, p) < date_rate and isinstance(old, str) and old:
            ts = parse_date(old, check_range=False)
            if ts is not None:
                try:
                    value["DataNascimento"] = ts.replace(year=ts.year + 2).strftime("%Y-%m-%dT%H:%M:%S")
                    changed["DataNascimento"] += 1
                except ValueError:
                    pass
        sex = value.get("Sexo")
        if unit_draw(seed, "Sexo", f, p) < sex_rate and isinstance(sex, str) and sex:
            value["Sexo"] = "M" if sex == "F" else "F"
            changed["Sexo"] += 1
        out.append((f, p, json.dumps(value, ensure_ascii=False)))
    return out, changed


def edges(registry):
    out = {}
    for r in registry:
        rgd = r["RGD"]
        ident = rgd if rgd not in (None, "") else r["RGN"]
        if ident is None:
            continue
        for parent in (r["paiId"], r["maeId"]):
            if parent not in (None, ""):
                out.setdefault(ident, set()).add(parent)
    return out


def closure(graph):
    result = {}
    for start in graph:
        dist, frontier = {}, [start]
        level = 0
        while frontier:
            level += 1
            nxt = []
            for node in frontier:
                for parent in graph.get(node, ()):
                    if parent not in dist:
                        dist[parent] = level
                        nxt.append(parent)
            frontier = nxt
        for anc, d in dist.items():
            result[(start, anc)] = d
    return result
