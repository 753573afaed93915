from pathlib import Path


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the checkpoint's last commit to simulate a crash just after the batch was written."""
    last_commit = max(
        checkpoint.glob("commits/[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
