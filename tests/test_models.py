"""Model replies: faults in the JSON are mended, texts in it stay as they are.  All replies are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from careerlake.operators import models


def test_mended_json(spark):
    texts = {
        """{'score': 7, 'reason': 'It's near https://a.example // not a comment',}""": {"score": 7, "reason": "It's near https://a.example // not a comment"},
        """{score: -1.5e3, /* note */ ok: True, none: None, // end\n list: [1, 2, ], }""": {"score": -1500.0, "ok": True, "none": None, "list": [1, 2]},
        """{"reason": "says 'hi', {x: 1,} /* kept */", "n": 1}""": {"reason": "says 'hi', {x: 1,} /* kept */", "n": 1},
        """{'reason': 'a "quoted" word \\' and \\n', 'level': senior}""": {"reason": "a \"quoted\" word ' and \n", "level": "senior"},
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", models.mend_json(F.col("t")).alias("j")).collect()
    assert {r.t: json.loads(r.j) for r in rows} == texts


def test_replies(spark):
    replies = [(1, 'Sure!\n```json\n{"score": 80, "reason": "Good fit"}\n```'), (2, "{score: 55, reason: 'It's a stretch',}"), (3, "No idea"), (4, None),
               (5, 'score: 40, and then the reply breaks off {"')]
    found = {r.id: (r.ok, r.method, r.score, r.reason) for r in models.parse_model_responses(spark.createDataFrame(replies, "id int, reply string"), repair=True).collect()}
    assert found == {1: (True, "json", 80.0, "Good fit"), 2: (True, "repaired", 55.0, "It's a stretch"), 3: (False, None, None, None), 4: (False, None, None, None),
                     5: (True, "regex", 40.0, None)}
