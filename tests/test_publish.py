import datetime as dt
import tempfile

import pytest

from servicebay.context import Tables
from servicebay.plans import catalog


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_catalog_lists_what_can_be_read(spark, small_dir):
    t = Tables(spark, small_dir)
    listed = catalog.data_dictionary(t).collect()
    assert len({(r.layer, r.object_name) for r in listed}) == 9 + 6 + 11
    for layer, name in (("datasets", "vehicles"), ("core", "line_items"), ("analytics", "monthly_revenue")):
        columns = [(r.column_name, r.data_type) for r in sorted(listed, key=lambda r: r.position)
                   if (r.layer, r.object_name) == (layer, name)]
        assert catalog.read_object(t, layer, name).dtypes == columns == spark.table(f"{layer}_{name}").dtypes
    for unknown in (("core", "vehicle"), ("cores", "vehicles")):
        with pytest.raises(LookupError):
            catalog.read_object(t, *unknown)
