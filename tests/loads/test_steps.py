import json

from millrace.loads.steps import Step
from millrace.operators.merge import MergeEffect
from millrace.operators.ordering import Batch


def make_merge_step(number, partitions, updated=2):
    effect = MergeEffect(min(updated, 1), updated, updated, list(partitions))
    batch = Batch(number, 10, 10 * number, 10 * number + 9)
    return Step(number, "merge", 10, 10 - effect.matched, updated, batch, effect)


def test_step_round_trips_through_journal():
    for step in (make_merge_step(1, ["a", None]), Step(1, "append", 0, 0)):
        assert Step.from_journal(json.loads(json.dumps(step.to_journal()))) == step
