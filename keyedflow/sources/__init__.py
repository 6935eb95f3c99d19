"""Readers and writers: landed logs, topic folders, Avro files and schema registries."""
