from pulsegrid.functions.json_fields import parse_line
from pulsegrid.plans import validate as V
from helpers import packets_df


def fields(line):
    out = parse_line(line)
    return out[0], out[1:]


def test_well_formed_object_keeps_json_text_and_kind():
    malformed, rest = fields('{"sensor_id": "s1", "heart_rate": 80, "spO2": "97", "x": 1}')
    assert not malformed
    assert rest[0:2] == ("s1", "string")
    assert rest[4:6] == ("80", "number")
    assert rest[8:10] == ("97", "string")
    assert rest[2:4] == (None, None)  # absent key


def test_numbers_stay_as_written_and_constants_are_numbers():
    _, rest = fields('{"sensor_id":"s","heart_rate":63.10,"spO2":NaN,"battery_level":-Infinity,"body_temperature":1e2}')
    assert rest[4:6] == ("63.10", "number")
    assert rest[8:10] == ("NaN", "number")
    assert rest[10:12] == ("-Infinity", "number")
    assert rest[6:8] == ("1e2", "number")


def test_null_true_false_words():
    _, rest = fields('{"sensor_id":null,"heart_rate":true,"spO2":false}')
    assert rest[0:2] == ("null", "null")
    assert rest[4:6] == ("true", "boolean")
    assert rest[8:10] == ("false", "boolean")


def test_malformed_lines():
    # Deliberately broken packet lines, made up for the test.
    for line in ["", "   ", "null", "[]", "5", "not-json", "{'a': 1}", '{"a": 1} x',
                 '{"a":1}{"b":2}', '[{"sensor_id": "s"}]', '{"sensor_id": "s"', '"text"']:
        assert fields(line)[0], line


def test_surrounding_white_space_is_removed():
    assert not fields('  {"sensor_id": "s"}\n')[0]


def test_quarantine_reasons(spark):
    raws = ["not-json", "{}", '{"sensor_id": 5}', '{"sensor_id": null}', '{"sensor_id": "ok"}', ""]
    parsed = V.parse_packets(packets_df(spark, raws))
    got = {r.seq: r.reason for r in parsed.collect()}
    assert got == {1: "malformed", 2: "no_sensor", 3: "no_sensor", 4: "no_sensor", 5: None, 6: "malformed"}


def test_fields_read_in_one_step_equal_those_read_from_texts(spark):
    # Odd and broken packets, made up for the test.
    values = ["70", "7e1", "-0", "1" * 400, "NaN", "-Infinity", "true", "false", "null", '" +71.5 "', '"7x"', '"NaN"', "[1]", '{"a": 2}', "[" * 2000 + "]" * 2000]
    raws = ['{"sensor_id": "s", "event_timestamp": "2027-04-19T15:41Z", "heart_rate": %s}' % v for v in values]
    raws += ["", "5", "{}", '{"sensor_id": 5}', '{"sensor_id": ""}', '{"sensor_id": "\\ud800"}', ' {"sensor_id": "s", "event_timestamp": 5} ',
             '{"sensor_id": "s"} x', '{"sensor_id": "a", "sensor_id": "b", "spO2": 1, "spO2": "2"}']
    packets = packets_df(spark, raws)
    texts = V.read_fields(V.parse_packets(packets), keep=("reason",)).orderBy("seq").collect()
    direct = V.packet_fields(packets, keep=("reason",)).orderBy("seq").collect()
    assert [r.reason for r in direct] == [r.reason for r in texts]
    assert [r for r in direct if r.reason is None] == [r for r in texts if r.reason is None]
