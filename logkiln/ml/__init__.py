"""MLlib pipelines: the level classifier and the burst forest."""
