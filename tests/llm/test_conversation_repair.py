"""Cheapest repairs against a search over all edits.  All turns are made up."""

import hashlib
import heapq
import random
import re

from shoprec.llm.conversation_repair import audit_conversations, conversation_digests, repair_conversations

LEGAL = re.compile("(s?(ua)+)?")


def cheapest(turns):
    """(cost, audit, repaired turns) by trying edits in order of cost, then audit; ``turns`` are (role, text, fault)."""
    queue, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, out = heapq.heappop(queue)
        if at == len(turns) and LEGAL.fullmatch(roles):
            return cost, audit, out
        state = at, roles[-1:], len(roles) > 0
        if state in seen:
            continue
        seen.add(state)
        steps = [(2, "I", at, name[0], ((name, ""),)) for name in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            steps.append((3, "D", at + 1, "", ()))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                steps.append((extra, "K", at + 1, role[:1] or "?", ((role, text),)))
                steps += [(2 + extra, "R", at + 1, name[0], ((name, text),)) for name in ("user", "assistant")]
        for paid, edit, after, initial, added in steps:
            longer = roles + initial
            if LEGAL.fullmatch(longer) or LEGAL.fullmatch(longer + "a") or LEGAL.fullmatch(longer + "ua"):
                heapq.heappush(queue, (cost + paid, audit + edit, after, longer, out + added))


def judged(turns):
    """Turns in order with their first fault."""
    seen, out = set(), []
    for _, role, text in sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2])):
        fault = "blank" if not text.strip(" \t\n\r\v\f") else "duplicate" if (role, text) in seen else None if re.search(r"[.!?][ \t\n\r\v\f]*\Z", text) else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def expected(turns):
    rows = judged([(n, " " if r is None else r, " " if t is None else t) for n, r, t in turns])
    numbers = [n for n, _, _ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, out = cheapest(rows)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest() if out else None
    return (gaps, *(sum(f == name for _, _, f in rows) for name in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


def found(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string")
    audits = audit_conversations(turns)
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repair_conversations(turns, audits)).collect()}
    return {r["conv_id"]: (*r[1:], digests.get(r["conv_id"])) for r in audits.collect()}


def test_repairs_equal_a_search_over_all_edits(spark):
    rng = random.Random(8)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No?", "Why not! ", "so it", "", " \n", None, "\x1c", "a.\nb", "So."]
    conversations = {}
    for i in range(600):
        n = rng.randint(1, 9)
        conversations[i or None] = [(rng.choice([None, *range(12)]) if rng.random() < 0.3 else k, rng.choice(roles[: rng.choice([2, 5, 8])]), rng.choice(texts) if rng.random() < 0.5 else f"Turn {k}.") for k in range(n)]
    rows = [(i, *turn, "x") for i, turns in conversations.items() for turn in turns]
    rng.shuffle(rows)
    assert found(spark, rows) == {i: expected(turns) for i, turns in conversations.items()}


def test_a_long_conversation(spark):
    n = 30_000
    rows = [(1, k, "ua"[k % 2] if k % 7 else "user", f"Text {k}.", None) for k in range(n)]
    (gaps, blank, duplicate, truncated, illegal, cost, audit, digest), = found(spark, rows).values()
    assert (gaps, blank, duplicate, truncated) == (0, 0, 0, 0) and illegal and cost and digest
    assert len(audit.replace("I", "")) == n


def test_no_turns(spark):
    assert found(spark, []) == {}
