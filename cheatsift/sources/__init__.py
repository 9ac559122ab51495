"""Input readers. Every input has an explicit schema, which avoids a schema inference scan."""
