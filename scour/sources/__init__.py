"""Line tables, record framing, and delimited readers and writers."""
