"""Table readers, the event payload parser shared by batch and stream, and writers for tables, files and topics."""
