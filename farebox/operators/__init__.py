"""DataFrame -> DataFrame transforms: header binding, lineage, cleaning, results, quality reports."""
