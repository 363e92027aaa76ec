"""Source settings that can be checked without a broker."""

from __future__ import annotations

import json
import os

import pytest
from pagepulse.plans import live
from pagepulse.streaming.sinks import read_batches


class Reader:
    """Stands for a session and its readers; keeps the settings that a source is given."""

    def __init__(self):
        self.settings = {}
        self.read = self.readStream = self

    def format(self, name):
        self.settings["format"] = name
        return self

    def option(self, name, value):
        self.settings[name] = value
        return self

    def load(self):
        return self.settings


LAUNCHERS = {
    live.top_pages_per_batch_from_topic: {},
    live.running_top_pages_from_topic: {"group_id": "g", "committer": None},
    live.running_leaders_from_topic: {},
    live.live_top_pages_from_topic: {},
    live.registration_count_from_topic: {"window": live.Sliding(10, 5)},
}


@pytest.mark.parametrize("launch", LAUNCHERS, ids=lambda f: f.__name__)
def test_topic_jobs_limit_their_micro_batches_and_start_where_told(launch, monkeypatch):
    class Asked(Exception):
        pass

    def source(spark, servers, topics, starting_offsets, max_offsets_per_trigger):
        raise Asked(servers, topics, starting_offsets, max_offsets_per_trigger)

    monkeypatch.setattr(live, "kafka_stream", source)
    with pytest.raises(Asked) as asked:
        launch(None, "a:1", "x", "out", "checkpoint", starting_offsets="{}", **LAUNCHERS[launch])
    assert asked.value.args == ("a:1", "x", "{}", live.MAX_OFFSETS)


def test_a_mistyped_result_path_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_batches(spark, os.path.join(scratch, "nowhere"), "page string").collect()
