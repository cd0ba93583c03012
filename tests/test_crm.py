"""CRM exports: applied in order they equal one export over the whole span, and an unfinished one is repeated."""

from __future__ import annotations

import pytest

from ordermart.plans import crm, incremental, marts

MOMENTS = ["2020-03-01T06:00:00", "2021-01-01T06:00:00", "2022-06-01T06:00:00"]


def test_exports_add_up(spark, sf0001, tmp_path, monkeypatch):
    workdir = str(tmp_path / "steps")

    def state(moment):
        found = marts.mart_customers_rfm(incremental.full_build(spark, sf0001, moment)["mart_customers"], "2025-01-01")
        return {r.customer_id: (r.customer_tier, r.rfm_segment) for r in found.collect()}

    held = before = state(MOMENTS[0])
    for moment in MOMENTS[1:]:
        with monkeypatch.context() as m:
            m.setattr(crm, "changed_segments", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
            with pytest.raises(KeyboardInterrupt):
                crm.next_crm_sync(spark, sf0001, moment, MOMENTS[0], workdir)
        sent = crm.next_crm_sync(spark, sf0001, moment, MOMENTS[0], workdir).collect()
        held = dict(held)
        for r in sent:
            assert held.get(r.customer_id, (None, None)) == (r.previous_tier, r.previous_segment) != (r.customer_tier, r.rfm_segment)
            assert r.op == ("insert" if r.customer_id not in held else "delete" if r.customer_tier is None else "update")
            held[r.customer_id] = (r.customer_tier, r.rfm_segment)
            if r.op == "delete":
                del held[r.customer_id]
        assert held == state(moment)
    assert crm.next_crm_sync(spark, sf0001, MOMENTS[-1], workdir=workdir).count() == 0
    whole = {r.customer_id: r for r in crm.crm_sync(spark, sf0001, MOMENTS[0], MOMENTS[-1], str(tmp_path / "whole")).collect()}
    assert set(whole) == {c for c in before.keys() | held.keys() if before.get(c) != held.get(c)}
    assert {r.op for r in whole.values()} >= {"insert", "update"}
