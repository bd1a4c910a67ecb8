"""Session settings that jobs rely on."""

from __future__ import annotations

from tillroll.session import SCAN_BYTES, SCAN_SETTING, cut_scans


def test_scans_are_cut_finely_unless_the_session_names_a_size(spark):
    one, other = spark.newSession(), spark.newSession()
    other.conf.set(SCAN_SETTING, "64m")
    for session in (one, other):
        cut_scans(session)
    assert (one.conf.get(SCAN_SETTING), other.conf.get(SCAN_SETTING)) == (str(SCAN_BYTES), "64m")
