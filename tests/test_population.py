"""Population documents: per-record envelope or flat parsing, validation, rejects."""

import json

from periodica.operators import population as POP


def _docs(spark, bodies):
    return spark.createDataFrame([(f"p{i}", b) for i, b in enumerate(bodies)], "source_path string, body string")


def test_envelope_and_flat_per_record(spark):
    docs = _docs(spark, ['{"data":[{"Year":"2013","Population":3.0E8}]}',
                         '{"Year":2014,"Population":5}\n{"Year":"2015","Population":"3.1234E+08"}',
                         '{"data":[]}',
                         '{x'])
    rows = sorted((r.source_path, r.year, r.population) for r in POP.parse_population(docs).collect())
    assert rows == [("p0", 2013, 300000000), ("p1", 2014, 5), ("p1", 2015, 312340000)]
    env = {(r.source_path, r.year) for r in POP.parse_population_envelope(docs).collect()}
    flat = {(r.source_path, r.year) for r in POP.parse_population_flat(docs).collect()}
    assert env == {("p0", 2013)} and flat == {("p1", 2014), ("p1", 2015)}


def test_truncated_decimals_and_nulls(spark):
    docs = _docs(spark, ['{"data":[{"Year":"2013.9","Population":"12.7"},{"Year":null,"Population":1},'
                         '{"Year":"x","Population":null},{"Year":2016}]}'])
    rows = sorted(((r.year, r.population) for r in POP.parse_population(docs).collect()), key=repr)
    assert rows == sorted([(2013, 12), (2016, None), (None, 1), (None, None)], key=repr)


def test_validate_json_one_value_only(spark):
    docs = _docs(spark, ['  {"b":1,"a":[2.0,"x"]} ', '{"a":1}\n{"b":2}', '{"data":[{"Year"', '{x', '[1],[2'])
    rows = {r.source_path: r for r in POP.validate_json(docs).collect()}
    assert rows["p0"].is_valid and rows["p0"].json is not None
    import json
    assert json.loads(rows["p0"].json) == {"b": 1, "a": [2.0, "x"]}
    assert [rows[f"p{i}"].is_valid for i in range(1, 5)] == [False] * 4
    assert all(rows[f"p{i}"].json is None for i in range(1, 5))


def test_strict_validation_raises(spark):
    import pytest
    with pytest.raises(Exception):
        POP.validate_json(_docs(spark, ['{x']), strict=True).collect()


def test_rejects(spark):
    docs = _docs(spark, ['{"data":[]}\n{x\n{"Year":null,"Population":1}\n{"Year":2014,"Population":null}'])
    got = {(r.problem, r.n) for r in POP.population_rejects(docs).collect()}
    assert got == {("empty_data", 1), ("invalid_json", 1), ("null_year", 1), ("null_population", 1)}


def test_one_value_check_agrees_with_json_loads(spark):
    import random

    from periodica.functions.json import is_one_json_value

    rnd = random.Random(11)
    atoms = ['{', '}', '[', ']', ',', ':', '"k"', '1', 'null', ' ', '"v"', 'true', '-2.5e3', '\n']
    texts = ["".join(rnd.choice(atoms) for _ in range(rnd.randint(1, 9))) for _ in range(1500)]
    texts += ['{"a":1} x', '[1],[2', '1}, {"x": 2', '{"data":[{"Year"', 'NaN', '  {"a":[1,{"b":null}]}  ']

    def loads_ok(s):
        try:
            json.loads(s, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
            return True
        except ValueError:
            return False

    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", is_one_json_value("s").alias("ok")).collect():
        assert r.ok == loads_ok(r.s), r.s
