"""Writers of collections, rollups, text and topics."""
