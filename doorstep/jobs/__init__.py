"""Jobs that read and write tables and models in the directories specified by a JobConfig."""
