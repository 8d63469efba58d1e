"""Trust and identities against plain Python, on stored tables and on small made-up cases."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from devpulse.operators.graph import connected, visit_shares
from devpulse.plans import jobs, people
from devpulse.sources.lake import read_table


def brute_shares(votes, follow=0.85):
    """Power iteration over the whole walk, dead ends included."""
    everyone = {p for pair in votes for p in pair}
    cast = Counter()
    for (voter, _), n in votes.items():
        cast[voter] += n
    share = {p: 1 / len(everyone) for p in everyone}
    for _ in range(600):
        lost = sum(s for p, s in share.items() if not cast[p])
        even = ((1 - follow) * (1 - lost) + lost) / len(everyone)
        share, before = dict.fromkeys(everyone, even), share
        for (voter, author), n in votes.items():
            share[author] += follow * before[voter] * n / cast[voter]
    return share


def close(found, wanted):
    return found.keys() == wanted.keys() and all(abs(found[p] / wanted[p] - 1) < 1e-3 for p in wanted)


def test_shares_of_made_up_votes(spark):
    rng = random.Random(4)
    ring = {(f"r{i}", f"r{(i + 1) % 30}"): 1 for i in range(30)}
    star = {(f"s{i}", "hub"): i + 1 for i in range(50)} | {("hub", "r0"): 2, ("hub", "nobody"): 1}
    mixed = {(f"m{rng.randrange(20)}", f"x{rng.randrange(20)}"): 3 for _ in range(40)} | {("x1", "m1"): 5, ("m1", "x1"): 9}
    votes = ring | star | mixed
    table = spark.createDataFrame([(*pair, n) for pair, n in votes.items()], "voter string, author string, n long")
    found = {r.person: r.share for r in visit_shares(table).collect()}
    assert close(found, brute_shares(votes)) and abs(sum(found.values()) - 1) < 1e-9
    assert visit_shares(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trust(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    votes, voters = Counter(), defaultdict(set)
    for r in read_table(spark, root, "gh_events").where("event_type = 'PullRequestEvent'").collect():
        if r.pr_merged and r.is_bot is False and r.actor_login and r.pr_author_login and r.actor_login != r.pr_author_login:
            votes[r.actor_login, r.pr_author_login] += 1
            voters[r.pr_author_login].add(r.actor_login)
    found = {r.actor: r for r in jobs.contributor_trust(spark, root).collect()}
    assert close({a: r.trust for a, r in found.items()}, brute_shares(votes))
    got = Counter()
    for (_, author), n in votes.items():
        got[author] += n
    assert all((r.votes, r.voters) == (got[a], len(voters[a])) for a, r in found.items())


def groups(links):
    """Union-find: the smallest node of each node's group."""
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in root}


def test_connected(spark):
    rng = random.Random(8)
    links = [(f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(170)]
    links += [(f"chain{i:03d}", f"chain{i + 1:03d}") for i in range(60)] + [("self", "self")]
    found = connected(spark.createDataFrame([*links, (None, "n1")], "a string, b string"))
    assert {r.node: r.component for r in found.collect()} == groups(links)


def brute_links(commits, events):
    pattern = re.compile(people.NO_REPLY)
    accounts = {(f"number:{e.actor_id}", f"login:{e.actor_login.lower()}") for e in events if e.actor_id is not None and e.actor_login}
    numbers = {a for a, _ in accounts}
    rows = {(c.author_email.lower(), c.author_name, (c.pusher_login or "").lower()) for c in commits if c.author_email is not None}
    links, known, own = set(accounts), set(), defaultdict(set)
    for mail, name, _ in rows:
        links.add((f"mail:{mail}", f"mail:{mail}"))
        if found := pattern.match(mail):
            number, login = found.groups()
            known |= {(login, name)} | {(used.split(":", 1)[1], name) for a, used in accounts if a == f"number:{number}"}
            links.add((f"mail:{mail}", f"number:{number}" if number else f"login:{login}"))
            if number and f"number:{number}" not in numbers:
                links.add((f"number:{number}", f"login:{login}"))
    for mail, name, pusher in rows:
        if not pattern.match(mail) and pusher and (mail.split("@")[0] == pusher or (name is not None and (pusher, name) in known)):
            own[mail].add(pusher)
    return links | {(f"mail:{m}", f"login:{p}") for m, logins in own.items() if len(logins) < people.SHARED_BY for p in logins}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identities_equal_union_find(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    commits = read_table(spark, root, "push_commits").select("author_email", "author_name", "pusher_login").collect()
    events = read_table(spark, root, "gh_events").select("actor_id", "actor_login").distinct().collect()
    person = {node: low.split(":", 1)[1] for node, low in groups(brute_links(commits, events)).items()}
    wanted = Counter()
    for c in commits:
        if c.author_email is not None:
            who = person[f"mail:{c.author_email.lower()}"]
            wanted[who, "mail", c.author_email.lower()] += 1
            if c.author_name is not None:
                wanted[who, "name", c.author_name] += 1
            if c.pusher_login is not None and person.get(f"login:{c.pusher_login.lower()}") == who:
                wanted[who, "login", c.pusher_login.lower()] += 1
    found = {(r.person, r.kind, r.value): r.commits for r in jobs.commit_author_identities(spark, root).collect()}
    assert {k: n for k, n in found.items() if n} == dict(wanted)
    assert any(kind == "login" and not n for (_, kind, _), n in found.items()) or folder == "odd"


def test_people_stay_apart_and_together(spark):
    """Made-up people: a rename, a private address, a namesake, and an address that all pushes share."""
    events = spark.createDataFrame([(7, "old-ann"), (7, "Ann"), (8, "bob"), (9, "ann2")], "actor_id long, actor_login string")
    rows = [
        ("7+old-ann@users.noreply.host", "Ann A", "ann"), ("a@home", "Ann A", "ann"), ("9+ann2@users.noreply.host", "Ann A", "bob"),
        ("bob@work", "B", "BOB"), ("stray@x", "Ann A", "bob"), (None, "Ann A", "ann"), ("11+new@users.noreply.host", None, "bob"),
        *[("ci@relay", f"P{i}", f"p{i}") for i in range(5)], *[(f"{20 + i}+p{i}@users.noreply.host", f"P{i}", f"p{i}") for i in range(5)],
    ]
    commits = spark.createDataFrame(rows, "author_email string, author_name string, pusher_login string")
    found = defaultdict(set)
    for r in people.commit_author_identities(commits, events).collect():
        found[r.person].add(r.value)
    assert found["ann"] == {"ann", "old-ann", "7+old-ann@users.noreply.host", "a@home", "Ann A"}
    assert found["ann2"] == {"ann2", "9+ann2@users.noreply.host", "Ann A"} and found["bob"] == {"bob", "bob@work", "B"}
    assert found["stray@x"] == {"stray@x", "Ann A"} and found["new"] == {"new", "11+new@users.noreply.host"}
    assert found["p1"] == {"p1", "21+p1@users.noreply.host", "P1"} and "ci@relay" in found["ci@relay"]
