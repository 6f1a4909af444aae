"""The JDBC reader's argument checks; reading itself needs a database and is not run here."""

import pytest

from quarry.sources.jdbc import read_jdbc


def test_partitioned_read_needs_all_bounds(spark):
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:example://nowhere/db", "film", partition_column="film_id", lower=1)
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:example://nowhere/db", "film", partition_column="film_id", lower=1, upper=9,
                  num_partitions=0)
