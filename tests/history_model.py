"""Single-machine models of the landed-file history jobs, used as brute-force references."""

from __future__ import annotations

from collections import Counter

CODES = {"A1", "G1", "J1", "P01", "Q01", "R01"}
WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def value(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def key_code(v: str) -> tuple[str, str]:
    return v[0:11].strip(WS), v[12:15].strip(WS)


def load(root: str, prefix: str = "landing/m25/"):
    import duckdb
    con = duckdb.connect()
    files = con.execute(f"SELECT file_path, modified_at FROM '{root}/feed_files.parquet' "
                        f"WHERE starts_with(file_path, '{prefix}') AND size_bytes > 0").fetchall()
    files.sort(key=lambda f: f[0], reverse=True)
    files.sort(key=lambda f: f[1])
    content: dict[str, dict[str, Counter]] = {f[0]: {} for f in files}
    for fp, line in con.execute(f"SELECT file_path, line FROM '{root}/feed_lines.parquet'").fetchall():
        if fp not in content:
            continue
        v = value(line)
        k, c = key_code(v)
        if c in CODES:
            content[fp].setdefault(k, Counter())[v] += 1
    return files, content


def snapshot_diff(files, content):
    if len(files) < 2:
        return []
    old, new = content[files[-2][0]], content[files[-1][0]]
    out = []
    for k in set(old) | set(new):
        if k not in old:
            out.append((k, "added"))
        elif k not in new:
            out.append((k, "removed"))
        elif old[k] != new[k]:
            out.append((k, "changed"))
    return out


def history(files, content):
    versions: dict[str, list] = {}
    for fp, ts in files:
        for k, c in content[fp].items():
            vs = versions.setdefault(k, [])
            if not vs or vs[-1][3] != c:
                vs.append([k, fp, ts, c])
    rows = []
    for k, vs in versions.items():
        for i, (key, fp, ts, c) in enumerate(vs):
            nxt = vs[i + 1][2] if i + 1 < len(vs) else None
            rows.append((key, fp, ts, nxt, nxt is None, sum(c.values())))
    return rows


def last_file_per_key(files, content) -> dict[str, str]:
    last = {}
    for fp, _ in files:
        for k in content[fp]:
            last[k] = fp
    return last


def components(root: str) -> list[tuple]:
    import duckdb
    con = duckdb.connect()
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            if rb < ra:
                ra, rb = rb, ra
            parent[rb] = ra

    first: dict[tuple, str] = {}
    for (line,) in con.execute(f"SELECT line FROM '{root}/feed_lines.parquet'").fetchall():
        v = value(line)
        k, c = key_code(v)
        if c not in ("G1", "P01"):
            continue
        parent.setdefault(k, k)
        val = ("g", v[16:30].strip(WS)) if c == "G1" else ("p", v[50:90].strip(WS))
        if val[1] == "":
            continue
        if val in first:
            union(first[val], k)
        else:
            first[val] = k
    groups = Counter(find(k) for k in parent)
    return [(k, find(k), groups[find(k)]) for k in parent]
