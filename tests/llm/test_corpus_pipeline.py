"""All stages from documents to packed sequences, each checked on the rows that it got."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.test_operators import fingerprint, ids_of


def test_each_stage_works_on_what_the_one_before_kept(spark, sf001, monkeypatch):
    given = []

    def watched(stage):
        def run(spark, docs, root):
            given.append((docs.columns, docs.collect()))
            return stage(spark, docs, root)
        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, watched(stage)) for name, stage in corpus_pipeline.STAGES])
    pieces = corpus_pipeline.run(spark, sf001).collect()
    assert all(columns == given[0][0] for columns, _ in given)
    documents, accepted, cut, single, mixed = (rows for _, rows in given)

    assert 0 < len(accepted) < len(documents) and set(accepted) <= set(documents)

    lines = [frozenset(line.split()) for row in cut for line in (row.text or "").split("\n") if line.strip()]
    assert len(lines) == len(set(lines))
    before = {row.doc_id: Counter((row.text or "").split("\n")) for row in accepted}
    assert all(Counter((row.text or "").split("\n")) <= before[row.doc_id] for row in cut if row.text)

    prints = [fingerprint(row.text) for row in single]
    assert set(single) <= set(cut)
    assert all((a ^ b).bit_count() > 2 for i, a in enumerate(prints) for b in prints[:i])

    assert {row.doc_id for row in mixed} <= {row.doc_id for row in single}

    used = Counter()
    for piece in pieces:
        used[piece.sequence_id] += piece.length
    assert max(used.values()) <= 2048
    assert sum(used.values()) == sum(len(ids_of(row.text, 1)) for row in mixed)
