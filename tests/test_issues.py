"""Looking up known errors, against a plain computation. All messages are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from logkiln.operators import issues
from logkiln.operators.issues import known_issues


def similarities(message: str, earlier: list[str]) -> list[float]:
    bags = {m: Counter(re.findall(r"\w+", m.lower())) for m in [*earlier, message]}
    df = Counter(w for m in earlier for w in bags[m])
    weigh = lambda m: {w: n * math.log((len(earlier) + 1) / (df[w] + 1)) for w, n in bags[m].items()}
    own = weigh(message)
    norm = lambda v: math.sqrt(sum(x * x for x in v.values()))
    out = []
    for m in earlier:
        other = weigh(m)
        both = norm(own) * norm(other)
        out.append(1.0 if m == message else sum(own.get(w, 0) * x for w, x in other.items()) / both if both else 0.0)
    return out


def test_most_similar_messages_equal_all_pairs(spark):
    rng = random.Random(2)
    make = lambda: " ".join(["error", *rng.choices(["disk", "net", "full", "lost", "retry", "auth", "read", "write"], k=rng.randint(0, 5))])
    earlier = sorted({make() for _ in range(60)} | {"", "error", "?!"})
    new = sorted({make() for _ in range(20)} | {"error", "?!", "", "error unheard", "all new", "Error disk disk"})
    rows = [(i, m) for i, m in enumerate(new)] * 2 + [(99, "all new")]
    found = known_issues(spark.createDataFrame(rows, "line_id long, message string"),
                         spark.createDataFrame([(m,) for m in earlier * 2], "message string")).collect()
    for message in new:
        own = sorted((r for r in found if r.message == message), key=lambda r: r.rank)
        every = similarities(message, earlier)
        expected = [s for s in sorted(every, reverse=True)[:3] if s > 1e-12] or [0.0]
        assert [r.rank for r in own] == list(range(1, len(expected) + 1))
        assert all(abs(r.similarity - e) < 1e-9 for r, e in zip(own, expected))
        assert all(r.known_message is None or abs(every[earlier.index(r.known_message)] - r.similarity) < 1e-9 for r in own)
        assert message not in earlier or own[0].known_message == message
        assert {r.lines for r in own} == {2 if message == "all new" else 1}
    none = known_issues(spark.createDataFrame(rows, "line_id long, message string"), spark.createDataFrame([], "message string"))
    assert {(r.rank, r.known_message, r.similarity) for r in none.collect()} == {(1, None, 0.0)}


def test_tasks_return_only_the_best_matches(spark):
    new = spark.createDataFrame([(i, 0, 1.0) for i in range(5)], "id long, word_id long, weight double")
    known = spark.createDataFrame([(i, 0, 0.001 * (i + 1)) for i in range(300)], "id long, word_id long, weight double")
    rows = issues.most_alike(new, known, 3, new_blocks=2, known_blocks=4).collect()
    assert len(rows) == 5 * 3 * 4
    for message in range(5):
        assert sorted((r.known_id for r in rows if r.new_id == message), reverse=True)[:3] == [299, 298, 297]
