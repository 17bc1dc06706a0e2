"""``DataFrame -> DataFrame`` transforms over samples, points, logs and messages."""
