"""Writers for stored tables, dated snapshots and workbooks."""
