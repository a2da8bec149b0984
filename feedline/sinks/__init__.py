"""Writers: partitioned layer tables, CSV splits, workbooks."""
