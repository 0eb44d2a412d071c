"""Line-ups: player ownership and points scored."""
