"""Writers: CSV and daily JSON exports, managed and external tables, checked appends, stream
sinks and message topics."""
