"""Ratings against dense solutions in numpy."""

from collections import defaultdict

import numpy as np
import pytest

from paddock.plans import ratings
from paddock.plans.curated import results_in_current_races


@pytest.mark.parametrize("penalty", [10.0, 0.5])
def test_effects_equal_a_dense_solution(spark, odd, penalty):
    races = defaultdict(list)
    for r in results_in_current_races(spark, odd, ["driver_id", "constructor_id", "position_order"]).collect():
        if r["driver_id"] is not None and r["constructor_id"] is not None:
            races[r["race_id"]].append((("d", r["driver_id"]), ("t", r["constructor_id"], r["year"]), r["position_order"]))
    rows = [(d, t, np.mean([(q > p) + (q == p) / 2 for j, (*_, q) in enumerate(field) if j != i]) - 0.5)
            for field in races.values() if len(field) > 1 for i, (d, t, p) in enumerate(field)]
    place = {node: i for i, node in enumerate({n for row in rows for n in row[:2]})}
    matrix, target = np.eye(len(place)) * penalty, np.zeros(len(place))
    for d, t, score in rows:
        pair = [place[d], place[t]]
        matrix[np.ix_(pair, pair)] += 1
        target[pair] += score
    exact = np.linalg.solve(matrix, target)
    got = ratings.driver_team_effects(spark, odd, penalty).collect()
    assert {(r["driver_id"], r["constructor_id"], r["year"]) for r in got} == {(d[1], *t[1:]) for d, t, _ in rows}
    assert sum(r["entries"] for r in got) == len(rows)
    for r in got:
        assert r["driver_rating"] == pytest.approx(0.5 + exact[place["d", r["driver_id"]]], abs=2e-4)
        assert r["team_rating"] == pytest.approx(0.5 + exact[place["t", r["constructor_id"], r["year"]]], abs=2e-4)


def test_no_results_have_no_effects(spark):
    assert ratings.solve_effects(spark.createDataFrame([], "left string, right string, n long, score double")).collect() == []


def test_strengths_are_at_the_maximum(spark, odd):
    places = defaultdict(dict)
    for r in results_in_current_races(spark, odd, ["driver_id", "position_order"]).collect():
        if r["driver_id"] is not None:
            field = places[r["race_id"]]
            field[r["driver_id"]] = min(r["position_order"], field.get(r["driver_id"], r["position_order"]))
    ids = sorted({d for field in places.values() for d in field})
    number = {d: i for i, d in enumerate(ids)}
    fields = [(np.array([number[d] for d in field]), np.array(list(field.values()))) for field in places.values()]
    races = np.bincount(np.concatenate([who for who, _ in fields]))
    exact = np.ones(len(ids))
    for _ in range(2000):
        answers = np.zeros(len(ids))
        for who, place in fields:
            answers[who] += (place[None, :] <= place[:, None]) @ (1 / ((place[None, :] >= place[:, None]) @ exact[who]))
        exact = (races + 5) / (answers + 5)
    assert exact.mean() == pytest.approx(1)
    got = {r["driver_id"]: r for r in ratings.driver_strengths(spark, odd).collect()}
    assert sorted(got) == ids
    assert [got[d]["races"] for d in ids] == races.tolist()
    assert np.allclose([got[d]["strength"] for d in ids], exact, rtol=2e-3)


def test_strengths_need_few_steps_when_races_outweigh_the_prior(spark, monkeypatch):
    # Neighbours of a ring of drivers race each other; in every third race the order is turned round.
    rows = [(race, (race + i) % 24, i if race % 3 else 5 - i) for race in range(960) for i in range(5)]
    entries = spark.createDataFrame(rows, "race_id long, driver_id long, position_order long")
    steps, one_step = [], ratings._stronger
    monkeypatch.setattr(ratings, "results_in_current_races", lambda *_: entries)
    monkeypatch.setattr(ratings, "_stronger", lambda *given: steps.append(1) or one_step(*given))
    got = ratings.driver_strengths(spark, "").collect()
    assert {r["races"] for r in got} == {200}
    assert np.mean([r["strength"] for r in got]) == pytest.approx(1, abs=1e-3)
    assert len(steps) <= 30
