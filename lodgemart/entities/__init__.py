"""Business definitions shared across jobs, such as sales, chats and active contracts."""
