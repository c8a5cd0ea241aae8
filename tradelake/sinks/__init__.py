"""Writers: topic records, quarantine, the partitioned lake and the serving table."""
