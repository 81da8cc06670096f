"""Reading one branch of untrusted remotes with the ``git`` program, inside a task.

A clone is bare and shallow. Files are read from its object store and never checked out, so
nothing in a repository can run, follow a link or write outside the clone. No step has a limit on
its size or duration: it is stopped only when it has been silent for too long.
"""

import errno
import io
import math
import os
import re
import select
import shutil
import signal
import stat
import subprocess
import tempfile
from binascii import hexlify
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager, suppress
from pathlib import Path

_URL = re.compile(r"(?P<protocol>[a-z]+)://[^\x00-\x1f]+")
# Git marks whatever it merely relays with "remote", so a host cannot fake this.
_DISK_FULL = re.compile(rb"^(?!.*remote).*No space left on device$", re.MULTILINE)
_TRANSPORT_FAULT = re.compile(
    rb"early EOF|RPC failed|unexpected disconnect|hung up|Connection (reset|refused|timed out)"
    rb"|Failed to connect|Could not resolve|returned error: (429|5\d\d)"
)
_NO_SUCH_BRANCH = b"couldn't find remote ref"
_OTHER_HASH = re.compile(
    rb"mismatched algorithms|support this repository's object format"
)
_SHA256_CONFIG = (
    "[core]\nrepositoryFormatVersion = 1\n[extensions]\nobjectFormat = sha256\n"
)
_OBJECT_HEADER = re.compile(rb"\w+ (?P<kind>\w+) (?P<size>\d+)\n")
_REGULAR_FILE_MODE = b"100"
_LAST_MESSAGE_BYTES = 1 << 16
# A tree beyond these bounds is worth a process of its own, which streams it.
_SMALL_TREE_FOLDERS = 32
_SMALL_TREE_BYTES = 1 << 16
# The reader holds on to the packs it has seen, and so to their disk space, until it is replaced.
_PACKS_PER_READER = 100
_BYTES_PER_READER = 8 << 20
# All that git inherits from the worker: enough to reach a host, nothing to log in with.
_INHERITED_VARIABLES = (
    "PATH",
    "GIT_SSL_CAINFO",
    "SSL_CERT_FILE",
    "http_proxy",
    "https_proxy",
    "no_proxy",
    "HTTPS_PROXY",
    "NO_PROXY",
)


class FetchError(Exception):
    """A failed clone: ``unreachable``, ``no_branch``, ``unreadable`` or ``timeout``."""

    def __init__(self, reason: str, is_transient: bool = False) -> None:
        super().__init__(reason)
        self.is_transient = is_transient


class _TimeoutPipe(io.RawIOBase):
    """The output of a process, which may never be silent for longer than ``stall_seconds``."""

    def __init__(self, process: subprocess.Popen, stall_seconds: float) -> None:
        self._pipe = process.stdout
        self._stall_seconds = stall_seconds
        self._watcher = select.poll()
        self._watcher.register(self._pipe, select.POLLIN)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if not self._watcher.poll(1000 * self._stall_seconds):
            raise FetchError("timeout", is_transient=True)
        return self._pipe.readinto(buffer)


class Clone:
    """A repository that holds the tip of one remote's branch at a time.

    Most remotes are small, and starting processes and making folders costs more than their
    transfer. So the folder and the process that reads from it serve one remote after another.
    """

    def __init__(
        self, folder: str, branch: str, protocols: Sequence[str], stall_seconds: float
    ) -> None:
        self._folder = folder
        self._branch = branch
        self._protocols = protocols
        self._stall_seconds = stall_seconds
        self._environment = {
            **{
                name: os.environ[name]
                for name in _INHERITED_VARIABLES
                if name in os.environ
            },
            "HOME": os.devnull,
            "LC_ALL": "C",
            "GIT_ALLOW_PROTOCOL": ":".join(protocols),
            "GIT_CONFIG_NOSYSTEM": "1",
            "GIT_TERMINAL_PROMPT": "0",
        }
        self._program = (
            os.path.abspath(found) if (found := shutil.which("git")) else "git"
        )
        self._tip = b""
        self._reader: tuple[subprocess.Popen, io.BufferedReader] | None = None
        self._reader_life = ExitStack()
        self._packs_held = self._bytes_held = 0

    @contextmanager
    def holding(self, url: str | None) -> Iterator[None]:
        """Fetch a remote for the length of a block. The next one finds nothing of it."""
        match = _URL.fullmatch(url or "")
        if not match or match["protocol"] not in self._protocols:
            raise FetchError("unreachable")
        try:
            self.download(url)
            yield
        except OSError as error:
            if error.errno != errno.E2BIG:
                raise
            raise FetchError("unreachable") from error
        finally:
            self._clear()

    def close(self) -> None:
        """End the reader. Another is started when one is needed."""
        self._reader_life.close()
        self._reader = None
        self._packs_held = self._bytes_held = 0

    def _clear(self) -> None:
        """Remove what a fetch has left, except ``FETCH_HEAD``, which the next one overwrites."""
        for parent, _, names in os.walk(self._folder):
            if "config" in names:
                self.close()
            for name in names:
                # A network mount keeps a removed pack under a hidden name while it is open.
                if name in ("HEAD", "FETCH_HEAD") or name.startswith("."):
                    continue
                with suppress(FileNotFoundError):
                    self._bytes_held += os.path.getsize(f"{parent}/{name}")
                    os.unlink(f"{parent}/{name}")
        self._packs_held += 1
        if (
            self._packs_held >= _PACKS_PER_READER
            or self._bytes_held >= _BYTES_PER_READER
        ):
            self.close()

    def download(self, url: str) -> None:
        """Fetch the branch into the repository, which must be empty.

        ``git clone`` transfers the same, but also writes and rewrites a configuration and
        references that nothing here reads, which for a small remote is a good part of its time.
        """
        folder = Path(self._folder)
        messages = self._fetch(url)
        if messages and _OTHER_HASH.search(messages):
            # A reader knows only the kind of ids that it was started with.
            self.close()
            (folder / "config").write_text(_SHA256_CONFIG)
            messages = self._fetch(url)
        if messages is None:
            fields = (folder / "FETCH_HEAD").read_bytes().split(b"\t")
            self._tip, fetched = fields[0], fields[-1]
            # Git would also settle for a reference whose name only ends like the wanted one.
            if not fetched.startswith(f"branch '{self._branch}' of ".encode()):
                raise FetchError("no_branch")
            return
        if _DISK_FULL.search(messages):
            # Failing the task gets it retried. The remote would keep its empty record for good.
            raise OSError(errno.ENOSPC, "No room for a clone", self._folder)
        if _NO_SUCH_BRANCH in messages:
            raise FetchError("no_branch")
        raise FetchError(
            "unreachable", is_transient=bool(_TRANSPORT_FAULT.search(messages))
        )

    def _fetch(self, url: str) -> bytes | None:
        """Transfer the tip of the branch. If that fails, return git's last messages."""
        # Keeping the pack makes git report its progress however few objects there are.
        command = [
            "-c",
            "fetch.unpackLimit=1",
            "--git-dir=.",
            "fetch",
            "--progress",
            "--depth=1",
        ]
        options = ["--no-tags", "--no-auto-gc", "--no-recurse-submodules"]
        wanted = ["--", url, f"refs/heads/{self._branch}"]
        messages = b""
        with self._git(*command, *options, *wanted, errors=subprocess.STDOUT) as (
            git,
            output,
        ):
            while chunk := output.read1():
                messages = (messages + chunk.replace(b"\r", b"\n"))[
                    -_LAST_MESSAGE_BYTES:
                ]
            return messages if git.wait() else None

    def files(self, suffix: str) -> Iterator[tuple[str, bytes]]:
        """The path and bytes of each regular file with the suffix, one file at a time."""
        listing = self._small_listing()
        for path, blob in self._listing() if listing is None else listing:
            if path.lower().endswith(suffix.lower()):
                content = self._read(blob, b"blob")
                if content is None:
                    raise FetchError("unreadable")
                yield path, content

    def _read(
        self, name: bytes, kind: bytes, most_bytes: float = math.inf
    ) -> bytes | None:
        """The content of an object, if it is whole, of that kind and not too large."""
        if self._reader is None:
            reader = self._git("--git-dir=.", "cat-file", "--batch")
            self._reader = self._reader_life.enter_context(reader)
        git, output = self._reader
        is_whole = False
        try:
            with suppress(BrokenPipeError):
                git.stdin.write(name + b"\n")
            header = _OBJECT_HEADER.fullmatch(output.readline())
            if header and header["kind"] == kind and int(header["size"]) <= most_bytes:
                content = output.read(int(header["size"]))
                is_whole = output.read(1) == b"\n"
            return content if is_whole else None
        finally:
            if not is_whole:
                # The rest of this reply would be taken for the next one.
                self.close()

    def _small_listing(self) -> list[tuple[str, bytes]] | None:
        """What ``_listing`` gives, through the reader; None if the tree is large or irregular."""
        entry_form = re.compile(
            rb"(?s)([0-7]{5,6}) ([^\0]+)\0(.{%d})" % (len(self._tip) // 2)
        )
        folders = [(b"", self._tip + b"^{tree}")]
        files = []
        room = _SMALL_TREE_BYTES
        for prefix, name in folders:
            tree, at = self._read(name, b"tree", room), 0
            if tree is None:
                return None
            while room > 0 and (entry := entry_form.match(tree, at)):
                mode, path, target = (
                    int(entry[1], 8),
                    prefix + entry[2],
                    hexlify(entry[3]),
                )
                if stat.S_ISDIR(mode):
                    folders.append((path + b"/", target))
                elif stat.S_ISREG(mode):
                    files.append((path, target))
                at = entry.end()
                room = room - len(path) - len(target)
            if at < len(tree) or len(folders) > _SMALL_TREE_FOLDERS:
                return None
        return [
            (path.decode(errors="backslashreplace"), blob)
            for path, blob in sorted(files)
        ]

    def _listing(self) -> Iterator[tuple[str, bytes]]:
        """The tree is streamed: a few small objects can list billions of paths."""
        with self._git("--git-dir=.", "ls-tree", "-r", "-z", "FETCH_HEAD") as (
            git,
            output,
        ):
            rest = b""
            while chunk := output.read1():
                *entries, rest = (rest + chunk).split(b"\0")
                for entry in entries:
                    if entry.startswith(_REGULAR_FILE_MODE):
                        header, _, path = entry.partition(b"\t")
                        yield path.decode(errors="backslashreplace"), header.split()[2]
            if git.wait():
                raise FetchError("unreadable")

    @contextmanager
    def _git(
        self, *arguments: str, errors: int = subprocess.DEVNULL
    ) -> Iterator[tuple[subprocess.Popen, io.BufferedReader]]:
        with subprocess.Popen(
            # A clone is thrown away after use, so it need not reach the disk safely.
            [self._program, "-c", "core.fsync=none", *arguments],
            bufsize=0,
            cwd=self._folder,
            env=self._environment,
            stdin=subprocess.PIPE,
            stdout=subprocess.PIPE,
            stderr=errors,
            start_new_session=True,
        ) as git:
            try:
                yield git, io.BufferedReader(_TimeoutPipe(git, self._stall_seconds))
            finally:
                if git.returncode is None:
                    # The transport runs in child processes, so the whole process group has to go.
                    os.killpg(git.pid, signal.SIGKILL)


@contextmanager
def empty_clone(
    branch: str, protocols: Sequence[str], stall_seconds: float, work_dir: str
) -> Iterator[Clone]:
    """The least that git takes for a repository, in a new folder that is removed afterwards."""
    os.makedirs(work_dir, exist_ok=True)
    with tempfile.TemporaryDirectory(prefix="clone-", dir=work_dir) as folder:
        Path(folder, "objects", "pack").mkdir(parents=True)
        Path(folder, "refs").mkdir()
        Path(folder, "HEAD").write_text("ref: refs/heads/unborn\n")
        with closing(Clone(folder, branch, protocols, stall_seconds)) as clone:
            yield clone


@contextmanager
def shallow_clone(
    url: str | None,
    branch: str,
    protocols: Sequence[str],
    stall_seconds: float,
    work_dir: str,
) -> Iterator[Clone]:
    """Clone into a new folder under ``work_dir``, and remove that folder afterwards."""
    with empty_clone(
        branch, protocols, stall_seconds, work_dir
    ) as clone, clone.holding(url):
        yield clone
