"""Plain-Python restatement of knowledge parsing and lexical search.

Used by the tests as an independent check of the Spark jobs on small tables.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

WS = re.compile(r"[\s\x1c-\x1f]+")


def current_snapshots(rows):
    best = {}
    for r in rows:
        k = r["file_name"]
        if k not in best or (r["loaded_at"], r["file_id"]) > (best[k]["loaded_at"], best[k]["file_id"]):
            best[k] = r
    return best


def parse_body(body):
    try:
        obj = json.loads(body)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict) or not all(isinstance(v, dict) for v in obj.values()):
        return None
    return obj


def _str(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":")) if isinstance(v, (dict, list)) else str(v)


def _arr(v):
    if isinstance(v, list) and all(isinstance(x, str) for x in v):
        return list(v)
    return None


def entries(rows):
    out = []
    cats = []
    for fname, r in current_snapshots(rows).items():
        obj = parse_body(r["body"])
        if obj is None:
            continue
        category = fname.split(".", 1)[0]
        cats.append(dict(file_name=fname, kind=r["kind"], category=category, title=r["title"],
                         description=r["description"], names=list(obj.keys())))
        for pos, (name, e) in enumerate(obj.items()):
            out.append(dict(file_name=fname, kind=r["kind"], category=category, name=name,
                            position=pos, definition=_str(e.get("definition")),
                            description=_str(e.get("description")), aliases=_arr(e.get("aliases")),
                            relevant_functions=_arr(e.get("relevant_functions")),
                            example_prompt=_str(e.get("example_prompt")),
                            example_solution=_str(e.get("example_solution")),
                            category_title=r["title"], category_description=r["description"]))
    return cats, out


def grams(text):
    out = []
    for w in WS.split((text or "").lower()):
        if not w:
            continue
        p = " " + w + " "
        for n in (2, 3, 4):
            out += [p[i:i + n] for i in range(len(p) - n + 1)]
    return out


def documents(cats, ents):
    docs = []
    for c in cats:
        label = "Prompts: " if c["kind"] == "prompts" else "Definitions: "
        text = "\n".join(["Title: " + (c["title"] or ""), "Description: " + (c["description"] or ""),
                          label + ", ".join(c["names"])])
        docs.append(((c["file_name"], None), c["kind"], c["category"], text))
    for e in ents:
        if e["kind"] == "prompts":
            text = "\n".join(["Prompt Name: " + e["name"], "Description: " + (e["description"] or ""),
                              "Aliases: " + ", ".join(e["aliases"] or []),
                              "Relevant Functions: " + ", ".join(e["relevant_functions"] or []),
                              "Example Prompt: " + (e["example_prompt"] or ""),
                              "Example Solution: " + (e["example_solution"] or "")])
        else:
            text = "\n".join(["Word: " + e["name"], "Definition: " + (e["definition"] or ""),
                              "Description: " + (e["description"] or ""),
                              "Aliases: " + repr(list(e["aliases"] or []))])
        docs.append(((e["file_name"], e["name"]), e["kind"], e["category"], text))
    return docs


def index(docs, k1=1.5, b=0.75):
    tfs = {key: Counter(grams(text)) for key, _, _, text in docs}
    lens = {key: sum(c.values()) for key, c in tfs.items()}
    avg = sum(lens.values()) / len(lens)
    weights = {}
    for key, c in tfs.items():
        for g, tf in c.items():
            weights[(key, g)] = tf * (k1 + 1) / (tf + k1 * (1 - b + b * lens[key] / avg))
    return tfs, weights


def idf(tfs):
    n = len(tfs)
    df = Counter(g for c in tfs.values() for g in c)
    return {g: (d, math.log(1 + (n - d + 0.5) / (d + 0.5))) for g, d in df.items()}


def scores(question, tfs, weights, use_idf=None):
    qg = set(grams(question))
    out = {}
    for key, c in tfs.items():
        shared = qg & c.keys()
        if shared:
            out[key] = sum(weights[(key, g)] * (use_idf[g][1] if use_idf else 1) for g in shared)
    return out


def lexical_search(question, docs, tfs, weights, per_kind=1, per_question=3, threshold=40.0):
    s = scores(question, tfs, weights)
    meta = {key: (kind, cat) for key, kind, cat, _ in docs}
    chosen = []
    for kind in ("definitions", "prompts"):
        cands = [(-round(s.get(key, 0.0), 6), cat, key[0]) for key, (k, cat) in meta.items()
                 if k == kind and key[1] is None]
        chosen += [f for _, _, f in sorted(cands)[:per_kind]]
    ents = [(-round(s.get(key, 0.0), 6), meta[key][0], meta[key][1], key[1], key[0])
            for key in meta if key[1] is not None and key[0] in chosen]
    hits = []
    for rank, (neg, kind, cat, name, _) in enumerate(sorted(ents)[:per_question], 1):
        if -neg >= threshold:
            hits.append((rank, kind, cat, name, -neg))
    return hits


def hybrid_search(question, qvec, docs, dvecs, tfs, weights, per_kind=1, per_question=3,
                  threshold=40.0, lw=1.0, dw=1.0):
    """Hybrid search comparing the question with every category and entry."""
    s = scores(question, tfs, weights)
    meta = {key: (kind, cat) for key, kind, cat, _ in docs}

    def hybrid(key):
        return lw * s.get(key, 0.0) + dw * float(sum(a * b for a, b in zip(qvec, dvecs[key])))
    chosen = []
    for kind in ("definitions", "prompts"):
        cands = [(-round(hybrid(key), 6), cat, key[0]) for key, (k, cat) in meta.items()
                 if k == kind and key[1] is None]
        chosen += [f for _, _, f in sorted(cands)[:per_kind]]
    ents = [(-round(hybrid(key), 6), meta[key][0], meta[key][1], key[1], key[0])
            for key in meta if key[1] is not None and key[0] in chosen]
    return [(rank, kind, cat, name, -neg) for rank, (neg, kind, cat, name, _) in
            enumerate(sorted(ents)[:per_question], 1) if -neg >= threshold]
