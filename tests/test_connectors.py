from strandline.sources.topic import _stream_path


def test_stream_path_names_the_same_file():
    assert _stream_path("/data/sf1/topic_messages.parquet") == "/data/sf1/topic_messages.parque[t]"


def test_kafka_range_options():
    import json
    from strandline.sources.topic import kafka_range_options
    opts = kafka_range_options("b:9092", "user_profiles", {3: (500, 900), 0: (100, 400)})
    assert json.loads(opts["assign"]) == {"user_profiles": [0, 3]}
    assert json.loads(opts["startingOffsets"]) == {"user_profiles": {"0": 100, "3": 500}}
    assert json.loads(opts["endingOffsets"]) == {"user_profiles": {"0": 400, "3": 900}}
    assert opts["failOnDataLoss"] == "false"
