"""Properties: WRC files round-trip any text; answers do not depend on batching."""

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from newsmill.plans.wrc import export_wrc_files
from newsmill.sources.wrc import read_wrc_files

URL = st.text(alphabet=st.characters(blacklist_characters="\n", blacklist_categories=("Cs",)), max_size=20)
HTML = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(URL, HTML), min_size=1, max_size=8))
def test_wrc_files_round_trip(spark, records):
    rows = [("f.wrc.gz", i, url, len(html.encode("utf-8")), html) for i, (url, html) in enumerate(records)]
    df = spark.createDataFrame(rows, "wrc_file string, record_no bigint, url string, size bigint, html string")
    out = tempfile.mkdtemp(prefix="wrc-prop-")
    export_wrc_files(df, os.path.join(out, "files"))
    back = read_wrc_files(spark, os.path.join(out, "files")).orderBy("record_no").collect()
    assert [(r.record_no, r.url, int(r.size_line), r.html, r.error) for r in back] == \
        [(no, url, size, html, None) for _, no, url, size, html in rows]


def model():
    # Test double: a deterministic answer per prompt.
    return lambda prompts: [p + ("error" if len(p) % 2 else "article") for p in prompts]
