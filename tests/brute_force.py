"""A plain-Python statement of the archive rules, used by the tests as an independent check.

It reads a handful of small archive objects one by one with ``zlib`` and ``json`` and applies
the validation, normalisation and first-arrival rules line by line. It is deliberately simple
and slow: it exists only to be compared with the Spark jobs on small inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import zlib

UTC = dt.timezone.utc
NAME = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})-([0-9]{1,2})\.json\.gz$")
KNOWN = {
    "WatchEvent", "ForkEvent", "PullRequestEvent", "PushEvent", "IssuesEvent",
    "IssueCommentEvent", "CreateEvent", "DeleteEvent", "ReleaseEvent",
}
ISO = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[Tt ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?([Zz]|[+-]\d{2}(?::?\d{2})?)?)?$"
)


def file_hour(path: str):
    m = NAME.match(path.rsplit("/", 1)[-1])
    if not m:
        return None
    y, mo, d, h = (int(x) for x in m.groups())
    try:
        return dt.datetime(y, mo, d, h, tzinfo=UTC) if h <= 23 else None
    except ValueError:
        return None


def decode(content: bytes):
    """(status, [(line_no, trimmed bytes)]) of one archive object."""
    data, rest, complete = b"", content, False
    try:
        while True:
            inflater = zlib.decompressobj(31)
            data += inflater.decompress(rest)
            if not inflater.eof:
                break
            rest = inflater.unused_data
            if not rest.strip(b"\x00"):
                complete = True
                break
            if rest[:2] != b"\x1f\x8b":
                raise zlib.error("trailing bytes")
    except zlib.error:
        return "corrupt", []
    lines = []
    pieces = data.split(b"\n")
    if pieces and pieces[-1] == b"":
        pieces.pop()
    for i, piece in enumerate(pieces, start=1):
        trimmed = piece.strip(b" \t\r\n\x0b\x0c")
        if trimmed:
            lines.append((i, trimmed))
    return ("complete" if complete else "truncated"), lines


def _reject_constant(name):
    raise ValueError(name)


def parse(line: bytes):
    """(reject_reason, value); reject_reason is None for a parsed line."""
    try:
        text = line.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    try:
        return None, json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "invalid_json", None


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def _is_num(v) -> bool:
    return (_is_int(v) or isinstance(v, float)) and not isinstance(v, bool)


def lax_id(v):
    if _is_int(v):
        return v
    if isinstance(v, float) and math.isfinite(v) and v == int(v):
        return int(v)
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        return int(v)
    return None


def event_time(v):
    if isinstance(v, str):
        m = ISO.match(v)
        if not m:
            return None
        y, mo, d, h, mi, s, frac, zone = m.groups()
        try:
            base = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0))
        except ValueError:
            return None
        if frac:
            base += dt.timedelta(microseconds=int((frac + "000000")[:6]))
        offset = dt.timedelta(0)
        if zone and zone not in ("Z", "z"):
            sign = -1 if zone[0] == "-" else 1
            digits = zone[1:].replace(":", "")
            offset = sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:4] or 0))
        return (base - offset).replace(tzinfo=UTC)
    if _is_num(v):
        seconds = v / 1000 if abs(v) > 2e10 else v
        micros = round(seconds * 1e6)
        return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=micros)
    return None


def validate(v):
    """The flattened envelope of a valid event, or None."""
    if not isinstance(v, dict):
        return None
    if not isinstance(v.get("id"), str) or not isinstance(v.get("type"), str):
        return None
    created = event_time(v.get("created_at"))
    repo = v.get("repo")
    if created is None or not isinstance(repo, dict):
        return None
    repo_id = lax_id(repo.get("id"))
    if repo_id is None or not isinstance(repo.get("name"), str):
        return None
    if repo.get("url") is not None and not isinstance(repo.get("url"), str):
        return None
    login, actor_id = "", None
    if "actor" in v:
        actor = v["actor"]
        if not isinstance(actor, dict):
            return None
        if "login" in actor:
            if not isinstance(actor["login"], str):
                return None
            login = actor["login"]
        if actor.get("id") is not None:
            actor_id = lax_id(actor["id"])
            if actor_id is None:
                return None
        for key in ("display_login", "gravatar_id", "url", "avatar_url"):
            if actor.get(key) is not None and not isinstance(actor[key], str):
                return None
    payload = v.get("payload", {}) if "payload" in v else {}
    if not isinstance(payload, dict):
        return None
    return {
        "event_id": v["id"], "event_type": v["type"], "created_at": created,
        "actor_login": login, "actor_id": actor_id, "repo_id": repo_id,
        "repo_name": repo["name"], "payload": payload,
    }


def truthy(v) -> bool:
    return v not in (None, False, 0, "", [], {}) and not (isinstance(v, float) and v == 0)


def misshapen(v) -> bool:
    return truthy(v) and not isinstance(v, dict)


def fell_back(ev) -> bool:
    p, t = ev["payload"], ev["event_type"]
    if t == "PullRequestEvent":
        pr = p.get("pull_request")
        if misshapen(pr):
            return True
        pr = pr if truthy(pr) else {}
        base = pr.get("base")
        if misshapen(base):
            return True
        base = base if truthy(base) else {}
        return misshapen(base.get("repo"))
    if t == "PushEvent":
        commits = p.get("commits")
        if (isinstance(commits, bool) or _is_num(commits)) and truthy(commits):
            return True
        if isinstance(commits, list):
            return any(isinstance(c, dict) and misshapen(c.get("author")) for c in commits)
    return False


def _obj(v):
    return v if truthy(v) and isinstance(v, dict) else {}


def pr_fields(ev):
    p = ev["payload"]
    pr = _obj(p.get("pull_request"))
    repo = _obj(_obj(pr.get("base")).get("repo"))
    action = p.get("action") if isinstance(p.get("action"), str) else None
    user = pr.get("user")
    author = user.get("login") if isinstance(user, dict) else None
    number = pr.get("number")
    language = repo.get("language")
    base_id = repo.get("id")
    return {
        "pr_number": number if _is_int(number) and -2**31 <= number < 2**31 else None,
        "pr_author_login": author if isinstance(author, str) and author else None,
        "pr_action": action,
        "pr_merged": truthy(pr.get("merged")) if action == "closed" else None,
        "pr_language": language if isinstance(language, str) and language else None,
        "pr_base_repo_id": base_id if _is_int(base_id) and base_id != 0 else None,
    }


def fork_id(ev):
    forkee = ev["payload"].get("forkee")
    fid = forkee.get("id") if isinstance(forkee, dict) else None
    return fid if _is_int(fid) else None


def commits(ev):
    """(commit_pos, sha, author_name, author_email) of a non-fallen push."""
    entries = ev["payload"].get("commits")
    if not isinstance(entries, list):
        return []
    def text(v):
        return v if isinstance(v, str) else None

    out = []
    for pos, c in enumerate(entries):
        if not isinstance(c, dict):
            continue
        author = c.get("author") if isinstance(c.get("author"), dict) else {}
        out.append((pos, text(c.get("sha")), text(author.get("name")), text(author.get("email"))))
    return out


def ingest(objects, patterns):
    """Brute-force results over landed objects (dicts with path, modification_time, content).

    Returns a dict of lists: audit, lines, rejects, valid (with path, line_no and lineage),
    events (first arrival per id), commits, edges and funnel (deduplicated).
    """
    out = {k: [] for k in ("audit", "lines", "rejects", "valid")}
    archive = [o for o in objects if file_hour(o["path"]) is not None]
    archive.sort(key=lambda o: (o["modification_time"], file_hour(o["path"]), o["path"]))
    for obj in archive:
        status, lines = decode(obj["content"])
        hour = file_hour(obj["path"])
        out["audit"].append((obj["path"], hour, status, len(obj["content"]), len(lines)))
        for line_no, line in lines:
            out["lines"].append((obj["path"], hour, line_no, line))
            reason, value = parse(line)
            if reason:
                out["rejects"].append((obj["path"], line_no, "parse", reason, line))
                continue
            ev = validate(value)
            if ev is None:
                out["rejects"].append((obj["path"], line_no, "validation", "validation", line))
                continue
            ev.update(path=obj["path"], line_no=line_no, file_hour=hour)
            ev["fell_back"] = fell_back(ev)
            ev["is_bot"] = any(p in ev["actor_login"].lower() for p in patterns)
            out["valid"].append(ev)
    events, commit_rows, edges, funnel = {}, {}, {}, {}
    for ev in out["valid"]:
        ok = not ev["fell_back"]
        typ = ev["event_type"]
        pr = pr_fields(ev) if typ == "PullRequestEvent" and ok else {}
        events.setdefault(ev["event_id"], (ev, pr))
        if typ == "PushEvent" and ok:
            for pos, sha, name, email in commits(ev):
                key = (ev["event_id"], sha, pos if sha is None else None)
                commit_rows.setdefault(key, (ev, pos, sha, name, email))
            if ev["actor_login"]:
                edges.setdefault((ev["actor_login"], ev["repo_id"], "commit_author"), ev)
        if pr.get("pr_author_login"):
            edges.setdefault((pr["pr_author_login"], ev["repo_id"], "pr_author"), ev)
        if typ in ("WatchEvent", "ForkEvent", "PullRequestEvent"):
            key = (ev["actor_login"], ev["repo_id"], typ, ev["created_at"])
            funnel.setdefault(key, (ev, pr.get("pr_action")))
    out["events"] = events
    out["commits"] = commit_rows
    out["edges"] = edges
    out["funnel"] = funnel
    return out
