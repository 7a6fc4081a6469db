"""Machine learning models: term features, the category classifier, subtopics and topics."""
