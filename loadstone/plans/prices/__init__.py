"""Market price pipelines, from raw price service responses to stored documents, flattened bars and analytics."""
