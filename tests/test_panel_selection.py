"""Selection of a variant panel where no threshold can be scored."""

from __future__ import annotations

from unittest.mock import MagicMock

import pytest

from cohortstack.plans import variants


def test_no_scored_threshold_is_an_error(spark, monkeypatch):
    for name in ("cut_lineage", "clump_candidates", "_effects", "LD", "P"):
        monkeypatch.setattr(variants, name, MagicMock())
    variants.P.best_threshold.return_value.where.return_value.first.return_value = None
    with pytest.raises(ValueError, match="no threshold could be scored"):
        variants.select_panel(MagicMock(), "PRSICE", MagicMock(), MagicMock())
